"""Batch jobs. Each ``*_sql`` module holds equivalent DuckDB queries for the matching job module."""

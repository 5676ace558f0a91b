"""Clickstream bot detection on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the few Python functions that run in tasks work on executors
# that do not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Long-running streams, and jobs that replay stored captures through them."""

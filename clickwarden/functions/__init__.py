"""Column expressions for time arithmetic, the wire format, IP addresses and file names."""

"""End-to-end jobs over record logs, one module per domain."""

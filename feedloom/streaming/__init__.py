"""Structured Streaming jobs. Results are independent of input order, batch boundaries and restarts."""

"""Continuous forms of the audit on Structured Streaming."""

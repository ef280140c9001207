"""Idempotent sinks: replaying a micro-batch does not duplicate rows."""

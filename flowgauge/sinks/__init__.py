"""Idempotent sinks whose writes can be retried without losing or duplicating rows."""

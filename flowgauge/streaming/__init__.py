"""Structured Streaming jobs whose results do not depend on delivery order or batch sizes."""

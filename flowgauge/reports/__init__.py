"""Batch reports implemented as DataFrame transformations."""

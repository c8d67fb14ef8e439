"""Readers for flows, raw lines and message topics, all with explicit schemas."""

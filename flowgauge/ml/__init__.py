"""Tunnelled flow classification: feature preparation, training, scoring and evaluation."""

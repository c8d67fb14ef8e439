"""Batch reports, live monitoring and tunnel detection for network flows, on Apache Spark."""

__version__ = "0.1.0"

"""Batch jobs that ingest data deliveries and keep stored tables up to date."""

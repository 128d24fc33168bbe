"""Batch jobs that build the bronze, silver and gold layers and keep them up to date."""

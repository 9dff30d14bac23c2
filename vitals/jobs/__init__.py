"""Batch jobs that keep the stored tables up to date."""

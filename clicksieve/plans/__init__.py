"""Batch jobs that cleanse, enrich, load and promote the data."""

"""Data-quality and reconciliation reports on files, topics and tables."""

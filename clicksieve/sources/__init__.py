"""Data sources and sinks: files, folder tables, databases and topics."""

"""Data sources and sinks: the service API, landed files, export files and stored tables."""

"""Data sources and sinks: raw source files, stored tables and lake zones."""

"""Data sources and sinks: files, tables, topics and object stores."""

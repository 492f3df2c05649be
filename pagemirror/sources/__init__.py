"""Data sources and sinks: the API, page files, tables and environments."""

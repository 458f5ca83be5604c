"""Readers, parsers and sinks: files, catalog tables, JDBC, listing feeds,
typed exports and HTML tables."""

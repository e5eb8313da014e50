"""Table readers, delivered-CSV parsing and table sinks."""

"""Table readers with declared schemas and CSV sources and sinks."""

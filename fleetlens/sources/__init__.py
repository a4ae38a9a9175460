"""Table and stream sources and sinks."""

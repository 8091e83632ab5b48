"""Table I/O: layer tables, publishing, compaction and landing files."""

"""Table definitions, plus readers and writers for tables, files and streams."""

"""I/O for input tables, text files, persisted results and the shared workspace."""

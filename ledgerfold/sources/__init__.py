"""I/O for input tables, databases, stored tables and report files."""

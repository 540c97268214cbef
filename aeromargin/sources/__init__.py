"""Storage I/O for raw feeds, delivered files, stored tables and CSV exports."""

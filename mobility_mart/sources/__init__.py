"""I/O for CSV extracts, stored tables, the catalog and shared scratch space."""

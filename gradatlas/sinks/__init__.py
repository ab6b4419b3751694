"""Writers for tables, exports and rejected input."""

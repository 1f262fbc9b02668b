"""Data I/O: table definitions, CSV import and export, scratch storage and mutable tables."""

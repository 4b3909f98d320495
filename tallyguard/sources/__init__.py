"""Data I/O: schemas, landing folders, catalog tables and shared scratch space."""

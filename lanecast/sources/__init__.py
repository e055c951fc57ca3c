"""Data sources and storage: files, tables and the weather API."""

"""Reads and writes: delivery CSV scans, Silver and Gold storage, listings and the SQL catalog."""

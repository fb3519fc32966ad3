"""Readers and writers for raw files, landing folders, CSV exports, stored tables and databases."""

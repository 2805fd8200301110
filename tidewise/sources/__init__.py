"""Readers and writers for readings, archives, threshold files and predictions."""

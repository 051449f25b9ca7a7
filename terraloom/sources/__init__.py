"""Readers and writers for release tables, boundary files and feeds."""

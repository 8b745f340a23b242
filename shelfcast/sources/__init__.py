"""Readers and writers for input tables, CSV uploads and shared job storage."""

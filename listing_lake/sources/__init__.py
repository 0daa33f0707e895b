"""Readers and writers for feed files, data directories and versioned tables."""

"""Readers and writers for input tables, landed files, versioned outputs and zipped reports."""

"""Readers and writers for the raw clinical tables, code maps and outputs."""

"""Readers and writers for graphs kept as text lines."""

"""Readers, writers and size checks for landed files and stored tables."""

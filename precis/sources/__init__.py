"""Readers and writers of line tables, corpus files and term tables."""

"""Readers and writers for tables, text files, example stores and models."""

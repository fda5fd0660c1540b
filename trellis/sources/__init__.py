"""Readers and parsers: tables, text files, point files, KEEL datasets and
the status stream."""

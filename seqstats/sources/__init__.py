"""Readers and writers: raw tables, plain text lines, delimited text, key/value text."""

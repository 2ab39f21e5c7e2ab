"""Readers and writers: tables, text lines, example record files, label files."""

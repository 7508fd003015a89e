"""Readers and writers: tables, CSV exports, JSON records, feeds and files."""

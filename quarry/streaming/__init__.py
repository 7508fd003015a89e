"""Structured Streaming jobs: each keeps its progress in a checkpoint folder
and writes to a table, so a stopped job resumes where it left off."""

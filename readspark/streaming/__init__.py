"""Structured Streaming jobs that incrementally update tables as reads and alignments arrive."""

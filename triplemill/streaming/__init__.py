"""Structured Streaming jobs that incrementally update tables from incoming lines and triples."""

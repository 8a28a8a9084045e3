"""Readers and writers: stored tables, message topics and table snapshots."""

"""Readers and writers: files, databases and streams."""

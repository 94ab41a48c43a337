"""Readers and writers: files, databases, object stores and dated snapshots."""

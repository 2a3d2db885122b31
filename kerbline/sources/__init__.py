"""Readers and writers: source tables, CSV, JSON documents and tables on shared storage."""

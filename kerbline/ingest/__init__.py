"""Ingest catalogue responses and downloaded files into versioned raw snapshots, and detect changes between them."""

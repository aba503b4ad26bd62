"""Readers for the paginated API, CSV files, JSON snapshots and landing tables."""

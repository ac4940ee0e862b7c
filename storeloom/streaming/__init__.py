"""Incremental, streaming versions of the order loads."""

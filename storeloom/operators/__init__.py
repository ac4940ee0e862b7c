"""Reusable table operators: keyed reductions, surrogate keys, snapshot merges."""

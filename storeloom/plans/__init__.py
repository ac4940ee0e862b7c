"""Warehouse plans: order reductions, dimensions, facts, marts, ROAS, quality."""

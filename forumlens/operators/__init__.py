"""Reusable DataFrame operators: ranking, group shares, pivots, table diff, sketches, graphs."""

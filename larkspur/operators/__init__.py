"""Grouped and global aggregates, quantiles, ordering and top-k."""

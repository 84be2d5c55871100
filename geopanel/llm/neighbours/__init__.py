"""Approximate nearest neighbour search by inner product, using blockwise scans of an IVF index."""

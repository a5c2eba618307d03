"""Exact product co-occurrence counts for baskets of any size.

A basket is the set of products in one order. Pair generation is quadratic in basket size, so it is
applied only to *regular* baskets, whose size is bounded by a constant. *Bulk* baskets are fully
counted without being collected into a single row or expanded into all their product pairs.
"""

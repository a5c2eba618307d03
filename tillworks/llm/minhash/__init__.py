"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

`sketches` converts texts into shingle sets and signatures. `cells` partitions each LSH bucket into
cells of bounded size. `verification` prunes candidate pairs by signature and verifies the rest on
the full shingle sets. `search` repeats these steps until it has found all links that affect the
grouping, and `groups` provides the public operators.
"""

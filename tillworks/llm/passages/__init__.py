"""Deduplicate passages copied from earlier documents, either verbatim or with small edits.

The algorithm is seed-chain-align. `seeds` finds word n-grams shared between documents. `chaining`
groups the matches between two documents into ordered chains. `alignment` compares the words between
and around a chain's matches. `spans` finds additional sources for text not yet removed. `repeats`
runs these steps and removes the passages. `blocks` reduces the shuffle size of the seeds.
"""

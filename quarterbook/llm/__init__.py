"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of input tables.
"""

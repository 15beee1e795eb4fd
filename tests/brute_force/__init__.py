"""Naive single-machine reference implementations of the queries, independent of the library."""

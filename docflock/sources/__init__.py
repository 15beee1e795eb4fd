"""Readers for XML dumps, seed lists, sweep configurations and the standard Parquet tables."""

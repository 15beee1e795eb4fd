"""Batch jobs that read and write files. Run them with ``python -m docflock``."""

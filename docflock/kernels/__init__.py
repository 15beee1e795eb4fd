"""Helpers that run in Python workers and process one Arrow batch or file split at a time."""

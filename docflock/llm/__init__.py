"""Operators that prepare text corpora for training language models.

No other part of the library imports this subpackage. All operators follow these conventions:

- They read only the specified columns, so other columns may have any name.
- A document is an (id, text) pair. Ids need not be unique, and null ids sort last.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Results are deterministic regardless of row order, partitioning or task retries.
"""

"""Built-in queries over a folder of the standard tables (see ``docflock.sources.tables``).

Each takes ``(spark, folder)`` and returns a DataFrame. Queries that write data also take an
``output`` folder, which must not exist yet and defaults to a path in the shared scratch folder.
"""

"""Multi-pass pipelines for vectorising a corpus, fitting clusters, and keeping tables up to date."""

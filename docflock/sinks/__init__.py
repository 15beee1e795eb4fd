"""Writers for clusters, sweeps and seed lists. None of them overwrites an existing path."""

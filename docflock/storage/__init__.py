"""Storage locations and atomic publishing for intermediate and persistent tables."""

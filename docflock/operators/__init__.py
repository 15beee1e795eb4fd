"""Individual DataFrame transformations used to compose plans and jobs."""

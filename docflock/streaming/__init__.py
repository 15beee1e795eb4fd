"""Structured Streaming jobs over file sources. Each job resumes from its checkpoint."""

"""Structured Streaming versions of the scoring and curation jobs."""

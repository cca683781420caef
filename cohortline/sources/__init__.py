"""Readers and writers for extracts, uploaded files, request logs, reports and stored tables."""

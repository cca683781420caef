"""Corpus preparation for language-model training: filtering, deduplication, search, tokenization and archives."""

"""Operators for preparing text corpora: deduplication, language, contamination, tokens, chat and scoring."""

"""Operators for preparing text corpora: de-duplication, archives, language, tokens, pages and scoring."""

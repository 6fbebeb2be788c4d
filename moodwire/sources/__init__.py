"""Readers, parsers and writers for tables, raw lines, the corpus, the feed and sessions."""

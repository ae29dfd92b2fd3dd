"""Paragraph- and passage-level deduplication against earlier documents."""

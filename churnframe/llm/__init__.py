"""Preparation of text corpora: deduplication, filtering, extraction, scanning, search and mixing."""

"""Preparing text, pages and vectors as training data: duplicates, quality, safety, mixing."""

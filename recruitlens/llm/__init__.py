"""Operators for preparing training text: cleaning, deduplication, tokenizing and scoring of documents."""

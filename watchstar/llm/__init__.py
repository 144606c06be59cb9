"""Preparing text for language-model training: cleaning, deduplication, scoring, mixing, packing and formatting."""

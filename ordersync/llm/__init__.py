"""Operators for cleaning, filtering and packing text corpora for language-model training."""

"""LLM training data preparation: extraction, filtering, deduplication, mixing and packing.

Each module provides a DataFrame transformation and a job that applies it to a data directory.
Nothing else in the library depends on this package.
"""

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

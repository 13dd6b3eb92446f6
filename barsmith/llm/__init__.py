"""Text corpus preparation for language model training: deduplication, filtering, privacy and token layout."""

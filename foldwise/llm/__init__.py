"""Text corpus preparation for language model training: scoring, deduplication, scrubbing, tokenization and packing."""

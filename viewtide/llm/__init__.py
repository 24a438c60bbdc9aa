"""LLM training data preparation: text extraction, filtering, deduplication, tokenization and sequence packing."""

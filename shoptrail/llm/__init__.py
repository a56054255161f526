"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

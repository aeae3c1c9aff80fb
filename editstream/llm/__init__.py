"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenization.

Nothing else in the library depends on this subpackage.
"""

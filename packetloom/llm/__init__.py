"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenised output.

Nothing else in the library imports this package.
"""

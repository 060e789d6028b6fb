"""Text corpus preparation for language model training: filtering, deduplication, mixing and storage.

Nothing else in the library depends on this package.
"""

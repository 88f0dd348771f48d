"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and encoding.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

"""Operators that turn a corpus of documents and web pages into training data.

Nothing else in the library depends on this package.
"""

"""Operators that turn a web crawl into training data for language models.

The package builds on the library's general helpers; nothing else in the library depends on it.
"""

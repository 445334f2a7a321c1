"""Operators that transform web crawl data into training data for language models.

Each module contains one DataFrame operator or a shared helper. `jobs` applies the operators to the
tables in a data directory. Nothing else in the library depends on this package.
"""

"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface and a named query over the landed
tables. Nothing outside this package imports it.
"""

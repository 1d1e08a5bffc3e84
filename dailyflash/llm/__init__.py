"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface, and the query
that applies it to the standard ``documents`` or ``pages`` table.
"""

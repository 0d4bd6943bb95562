"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface (columns in, columns
or tables out).  Nothing outside this package imports it.
"""

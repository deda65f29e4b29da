"""Operators that prepare text, vectors and web pages for model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables. Nothing outside this subpackage imports it.
"""

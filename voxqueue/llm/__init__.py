"""Operators that prepare text for training language models.

Each module holds one operator with a general DataFrame interface and the
job that applies it to a folder of tables (``documents``, ``pages``).
Nothing else in the library imports this subpackage.
"""

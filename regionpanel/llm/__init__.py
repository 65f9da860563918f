"""Operators that prepare text collections for training language models.

Each module holds one operator and the job that applies it to the landed tables. Nothing outside
this package imports it.
"""

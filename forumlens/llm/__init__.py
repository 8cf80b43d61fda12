"""Operators that prepare text and vectors for training language models.

Each module holds one operator: a function over DataFrames or columns with its own
parameters, and a small job function of (spark, folder of stored tables) that applies it
to a whole table.  Nothing else in the library imports this subpackage.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. :mod:`trellis.llm.queries` applies
them to a folder of tables.
"""

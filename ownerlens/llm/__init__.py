"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames, plus the job that
applies it to a folder of tables.  ``text`` columns may be null (read as empty),
and columns that an operator does not name pass through or are ignored.
"""

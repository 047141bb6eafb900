"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. ``queries`` holds ready-made jobs that
read the tables of one folder and apply an operator with production parameters.
"""

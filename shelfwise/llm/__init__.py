"""Operators that prepare document collections for training language models.

Every operator takes DataFrames and works on whole texts.  ``jobs`` holds the
runnable reports over a folder of tables.
"""

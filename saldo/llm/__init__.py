"""Operators that turn a document corpus into training data.

Each module holds one operator as a function from DataFrames to DataFrames;
``jobs`` holds the runnable jobs over stored tables.
"""

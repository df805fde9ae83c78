"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames. ``queries`` applies them to a
folder of tables with production parameters.
"""

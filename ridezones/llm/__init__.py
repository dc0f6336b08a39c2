"""Operators that turn a raw text corpus into training data.

Each module holds one operator. All take DataFrames and name the id and text
columns they read, so extra columns, whatever their names, do not disturb them.
"""

"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and a job that applies it to a
whole table of a data folder.  Nothing else in the library imports this package.
"""

"""Operators that turn raw web text into language-model training data.

Each module holds one operator as functions on DataFrames, and the thin job
``job(spark, folder)`` that applies it to a whole stored table.  Nothing
outside this package imports it.
"""

"""Operators that turn raw web text into language-model training data.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions
and one query function ``f(spark, root)`` that applies it to a whole table.
"""

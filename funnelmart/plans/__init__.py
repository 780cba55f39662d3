"""Transformations that build the two curated tables from the raw tables.

Each module defines DataFrame transformations, followed by queries that take ``(spark, data_dir)``
and return the result of an individual transformation.
"""

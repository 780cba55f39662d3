"""Domain-independent DataFrame operators.

All operators are exact and designed for skewed inputs, where one key may hold a large share of rows.
"""

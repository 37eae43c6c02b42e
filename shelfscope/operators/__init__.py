"""Schema-agnostic DataFrame operators.

They are designed for skewed data: one key or one duplicated row may make up much of a table.
"""

"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns one. ``queries`` applies them to a folder of tables.
This package requires the ``llm`` extra. Nothing else in the library depends on it.
"""

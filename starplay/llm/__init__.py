"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take DataFrames; ``jobs`` applies
each of them to the tables in a data directory.
"""

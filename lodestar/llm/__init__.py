"""Jobs that turn a text corpus into training data for language models.

Each module holds one operator over DataFrames and a function of
``(spark, folder)`` that applies it to a stored table.  Nothing else in the
library imports this package.
"""

"""Operators that prepare text for language-model training.

One module per operator.  Each takes a DataFrame of documents (or pages) and
returns a DataFrame; the function at the end of a module that takes
``(spark, data_dir)`` applies the operator to a whole table with production
parameters.
"""

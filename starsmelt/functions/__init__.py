"""Cleaning rules and data quality checks as ``Column`` expressions that use only Spark built-in functions.

They can be combined in a single ``select``. ``starsmelt.operators`` applies them to whole DataFrames.
"""

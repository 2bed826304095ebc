"""Operators that turn a corpus of web text into language-model training data.

Each module holds one operator: it takes DataFrames and parameters, returns a
DataFrame, and states its handling of nulls, empty and very long texts, ties,
repeated rows and empty tables in its docstring.  :mod:`fleetlens.llm.jobs`
applies the operators to a folder of tables.
"""

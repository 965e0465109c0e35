"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; :mod:`ridelens.llm.queries`
applies them to a folder of tables.  Nothing outside this subpackage imports it.
"""

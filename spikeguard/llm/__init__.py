"""Operators that turn raw documents, pages and vectors into language-model training data.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""

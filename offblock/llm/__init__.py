"""Operators that turn raw text into training data for language models.

They extract, filter, deduplicate, mix, tokenize and search. Each takes and returns DataFrames.
Columns added by an operator overwrite input columns of the same name, and all other columns pass
through. Nothing else in the library depends on this package.
"""

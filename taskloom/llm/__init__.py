"""Operators that turn raw text into training data for language models.

Unless documented otherwise, they expect DataFrames with `doc_id` and `text` columns.
`taskloom.llm.queries` applies each operator to a directory of tables. The rest of `taskloom` does
not depend on this package.
"""

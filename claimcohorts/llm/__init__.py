"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Operators take DataFrames. Documents need a ``text`` column and, for operators that compare rows, an
integer ``doc_id``. Operators that add columns overwrite input columns of the same name and preserve
all others. `queries` applies each operator to a folder of tables.
"""

"""Text preprocessing for language model training: extraction, filtering, deduplication, formatting and packing.

Every operator is a function over DataFrames. Operators that add columns overwrite existing columns of the same name
and preserve the rest. Nothing else in the library depends on this subpackage.
"""

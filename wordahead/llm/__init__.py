"""LLM training data preparation: filtering, deduplication, mixing, archives and tokenization.

Nothing else in the library depends on this package. Its operators follow two conventions. Operators
that return their input rows preserve all input columns, and added columns overwrite input columns
of the same name. Empty input produces an empty result with the usual schema.
"""

"""Operators that turn crawled pages and plain documents into a training corpus for language models.

All operators follow these conventions:

* Input columns are passed as parameters, either as a column name or as an expression.
* Operators that add columns also preserve all input columns. An output column overwrites an input column of
  the same name, and no other input column can collide with the operator's temporary columns.
* Empty input produces an empty result with the same output schema. Texts are never truncated.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so completed steps survive executor loss.
"""

"""Text corpus preprocessing for language model training.

All operators follow these conventions:

* Documents are rows with an integer ``doc_id`` and a string ``text``. Null text is treated as
  empty, and text is never truncated.
* Each row is evaluated on its own text, even if its id is null or duplicated.
* Operators select only the columns they need, so extra input columns never cause name collisions.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir`` and all tasks are deterministic, so
  recovering from executor loss only requires a retry.

Nothing else in the library imports this package.
"""

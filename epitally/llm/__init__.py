"""Operators that prepare a text corpus for training language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- An operator that adds columns returns one row per input row, including duplicates. Other input
  columns pass through, unless overwritten by an output column of the same name.
- A task holds a few megabytes of text in memory at a time, or one document if that is larger.
- Intermediate results are written to ``spark.checkpoint.dir`` so they survive executor loss.
"""

from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)

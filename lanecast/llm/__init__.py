"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. All its operators follow these conventions:

- Documents have an integer ``doc_id`` and a ``text``. A word is a run of characters other than
  space, tab, line feed, vertical tab, form feed and carriage return. A null text has no words.
- Operators that add columns return one row per input row, including duplicates. Other columns
  pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the same output schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its in-flight tasks.
"""

"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, and duplicate rows get the same result;
- a null `doc_id` is preserved and sorts last;
- other columns are passed through, unless overwritten by an output column of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

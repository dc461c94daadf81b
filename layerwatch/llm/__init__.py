"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each operator's docstring describes how it handles nulls, empty texts, ties and duplicate rows. For all operators:

* Texts are never truncated, regardless of length.
* An empty input produces an empty result with the usual schema.
* Extra input columns may have any name. Operators that add columns pass them through, overwriting any that have the
  same name as an added column. All other operators ignore them.
"""

"""Operators that prepare a text corpus for training a language model.

Nothing else in talkshelf depends on this package. All operators follow these conventions:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Texts are processed in full, regardless of length.
- An output column overwrites an input column of the same name. Other input columns never conflict
  with an operator, regardless of their names.
"""

"""Operators that turn a web-scale corpus into training data: filtering, deduplication, search, tokenization, archiving.

Nothing else in the library imports this subpackage. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- rows with null keys and duplicate rows are processed like any other, and empty input produces an empty result;
- columns not named in the arguments are ignored or passed through unchanged, regardless of their names.
"""

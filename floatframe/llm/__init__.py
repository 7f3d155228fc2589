"""Operators that prepare text corpora for training language models.

They read only the columns they reference explicitly, so other columns can have any name. Nothing else in the
library depends on this subpackage.
"""

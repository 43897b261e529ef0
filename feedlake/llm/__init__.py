"""Prepare text corpora for training language models. Nothing else in the library depends on this package.

All operators process texts of any length without truncation and return no rows for empty input. Passthrough
columns can have any name and content, but an output column overwrites an input column of the same name.
"""

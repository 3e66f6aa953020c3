"""Prepare text corpora for language model training: filter, deduplicate, mix and shard.

Each operator is a DataFrame function in its own module. `queries` applies them to a directory of
tables using the settings in `recipe`. Nothing else in the library depends on this package.
"""

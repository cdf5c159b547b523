"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenise.

Every operator takes a DataFrame and the names of its id and text columns. It reads only those, so
other columns never collide with its internal ones, and it treats null text as empty. ``jobs``
applies the operators to the corpus tables. Nothing else in the library depends on this package.
"""

"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, with its
own documented treatment of nulls, empty texts, ties and repeated rows. ``queries``
applies the operators to the stored tables of a folder.
"""

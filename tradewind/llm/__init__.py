"""Operators for preparing text corpora: deduplication, fingerprints, scoring, tokenising, packing.

Each module holds one operator as functions from DataFrames to DataFrames; `queries`
applies them to the tables of one folder.
"""

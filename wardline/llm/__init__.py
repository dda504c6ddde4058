"""Preparation of text corpora for language-model training: filters, de-duplication, extraction, encoding, packing.

Each module holds one operation over a table of texts. Tables are read and shuffled by Spark;
Python runs only inside tasks, on Arrow batches of a few thousand rows.
"""

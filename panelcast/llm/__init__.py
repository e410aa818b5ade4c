"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operation over whole tables: secret scans, quality rules,
near-duplicate groups, web archives, sequence packing, chat formatting, benchmark
decontamination, binary token files, toxicity scores and licence scans.  ``jobs``
applies them to the tables of a data folder.
"""

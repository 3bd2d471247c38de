"""Preparation of text for language-model training.

Each module is one operator over a table of documents or conversations:
language identification, near-duplicate and repeated-passage removal,
benchmark decontamination, toxicity, licence and personal-data scans,
fingerprints, tokenisation and tool-call linking.  Operators take a DataFrame
and column names and return a DataFrame; ``reports`` holds the ready-made jobs
over a folder of Parquet tables.
"""

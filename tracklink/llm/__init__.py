"""Operators that prepare large text collections for language-model training.

Each module holds one operator: language identification, token counts, benchmark decontamination,
personal data, source mixing, exact and near deduplication, quality scoring, token files, main-text
extraction, byte-level BPE encoding, importance resampling and periodic runs. ``queries`` applies them to the tables of a folder.
"""

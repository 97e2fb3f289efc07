"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: personal data, chat
formatting, benchmark decontamination, near duplicates of texts and of
vectors, language identification, main text of web pages, licences, secrets,
sequence packing, conversation repair, resampling and fingerprints.  ``queries`` binds them to a folder of tables.
"""

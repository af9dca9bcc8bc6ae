"""Operators for preparing language-model training data.

URL filters, token packing, chat formatting, toxicity scores, language
identification, removal of repeated passages, personal data, benchmark
decontamination, near-duplicate groups by shingles or fingerprints, exact vector search,
whitening of embeddings and phrase mining. Each module
holds one operator with its own general interface, and a function of
``(spark, tables_dir)`` that applies it to the shared tables.
"""

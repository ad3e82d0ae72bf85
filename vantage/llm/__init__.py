"""Corpus preparation for language-model training: cleaning, deduplication, decontamination, tokenisation.

Every operator takes and returns DataFrames.  Work on text runs in Arrow
batches inside Spark tasks; everything that compares documents goes through
Spark's shuffles, so no task or driver ever holds the fingerprints, links or
texts of the whole corpus.
"""

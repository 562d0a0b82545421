"""Corpus operators for language-model training data: packing, de-duplication, filtering and scoring.

Every operator takes and returns Spark DataFrames. Text is processed inside
Arrow batches with numpy, so the JVM moves a few compact rows instead of one
row per word or n-gram.
"""

"""Preparation of text corpora for language-model training.

Archives, toxicity, duplicate lines and documents, benchmark leaks, personal
data, secrets, quality rules, chat transcripts and sequence packing.  Every
operator takes DataFrames and returns DataFrames; ``quarry.llm.jobs`` applies
them to the tables of a folder.
"""

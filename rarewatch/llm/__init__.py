"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, works on whole texts, and keeps its
intermediate tables under the session's shared checkpoint folder.
"""

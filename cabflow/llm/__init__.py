"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables of a
data folder, and ``corpus_pipeline.py`` at the repository top chains them.
"""

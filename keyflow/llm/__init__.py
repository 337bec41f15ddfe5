"""Operators that prepare text corpora for language-model training.

Every operator takes a frame of documents (``doc_id``, ``text`` and what else it
names), reads only the columns it needs and returns a new frame. Extra columns
are ignored, whatever their names.
"""

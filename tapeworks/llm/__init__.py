"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with an id and a text column and returns a
DataFrame keyed by that id.  ``queries`` applies them to the tables of a corpus
folder; the stages in ``corpus_pipeline.py`` chain five of them.

Ids are expected to be unique and not null.  Rows that repeat an id are reported
one by one.  Null texts count as empty.  Columns other than those an operator
names are ignored, whatever they are called.
"""

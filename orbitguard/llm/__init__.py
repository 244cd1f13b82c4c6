"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames; :mod:`.queries` applies
them to the tables of one folder.  Nothing else in the library imports this
subpackage.
"""

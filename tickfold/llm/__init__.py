"""Preparing text corpora for language-model training.

One module per operator; every operator takes DataFrames and returns a
DataFrame.  :mod:`tickfold.llm.queries` applies them to the tables of a folder.
Nothing else in the library imports this package.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  Operators keep whole results: nothing is capped, sampled or
cut, apart from classifier training, whose sample size is a parameter.
"""

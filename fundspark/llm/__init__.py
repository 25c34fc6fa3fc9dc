"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames of documents, web addresses or
conversations; ``queries`` applies them to the tables of one data folder.
"""

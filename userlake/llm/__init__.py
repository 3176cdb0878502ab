"""Preparation of text corpora for training language models.

Each module holds one operation over DataFrames of documents or web pages;
``plans`` applies them to a folder of tables.
"""

"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator over a DataFrame of documents and the job that
applies it to the stored ``documents`` table.
"""

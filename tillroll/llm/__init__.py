"""Preparation of text for language-model training: filters, de-duplication, scans,
extraction and mixing over tables of documents and web pages.

Each module holds one operator that takes and returns DataFrames. ``queries`` applies
them with production settings to the tables of a folder. Modules that run Python in
Spark tasks need this package installed on the workers.
"""

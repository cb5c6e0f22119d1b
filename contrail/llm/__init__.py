"""Preparing text collections for training language models.

Each module holds one operator over documents, vectors or messages;
``queries`` applies them to the tables of a data folder.
"""

"""Preparing text for language-model training: filters, de-duplication, mixing and tokenisation.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the ``documents`` and ``conversations`` tables of a folder.
"""

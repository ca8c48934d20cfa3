"""Preparing text for language-model training: filters, deduplication, tokens and layout.

Every operator takes DataFrames and returns one; the modules are independent of each other apart
from the helpers in `fragments`, `samples` and `components`.
"""

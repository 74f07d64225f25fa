"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator with a general interface; :mod:`pitchlake.llm.queries`
applies them to whole tables.
"""

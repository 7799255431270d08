"""Operators that turn collected text into training data for language models.

Input DataFrames must have the columns ``doc_id`` (an integer), ``text`` and, for some operators, ``lang``, ``source``
or ``url``. Nothing else in newssift depends on this package.
"""

"""Text operators for preparing training corpora.

Every operator takes a DataFrame of texts and the names of the columns it needs; other columns,
whatever they are called, pass through or are ignored. Nothing else in the library imports this
subpackage.
"""

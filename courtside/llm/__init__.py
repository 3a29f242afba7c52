"""Operators for preparing language-model training text: filters, joins, tokenising and archives."""

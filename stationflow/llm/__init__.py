"""Operators that turn text tables into language-model training data."""

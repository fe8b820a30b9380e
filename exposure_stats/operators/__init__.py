"""Relational building blocks of the exposure estimators."""

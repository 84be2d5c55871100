"""Analyses, with one package per subject area.

In each package, ``queries`` runs the analyses on a directory of raw tables, the other modules
contain DataFrame transformations, and the ``.sql`` files are DuckDB reference queries for
verifying the results.
"""

"""Analyses at province and district grain, based on the daily reports."""

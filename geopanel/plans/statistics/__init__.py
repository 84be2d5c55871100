"""Correlations and distributions of cases and mobility."""

"""Regressions of new cases on mobility: fitting, tuning and evaluation."""

"""Data splitting, fitting and scoring for regressions of ``label`` on a few feature columns."""

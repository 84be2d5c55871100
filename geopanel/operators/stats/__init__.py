"""Moments, correlation matrices and density estimates, computed globally or per group."""

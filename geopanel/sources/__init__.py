"""Readers for raw inputs, and result storage that lets interrupted jobs resume."""

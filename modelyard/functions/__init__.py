"""Scalar column expressions (normalisation, features, scoring)."""

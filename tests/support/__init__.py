"""Shared test utilities: synthetic data and result comparison helpers."""

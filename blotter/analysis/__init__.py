"""Analytical queries over the star schema. Each runs on a stored warehouse or directly on a landing table."""

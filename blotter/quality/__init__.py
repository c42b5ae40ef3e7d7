"""Data quality checks: operators that return violations, and the suite that runs on every build."""

"""A dimensional warehouse for police incident reports, built on PySpark.

CSV exports are loaded into a landing table, cleaned, and transformed into a validated star schema that
supports rate, trend and composition analysis. The README describes the jobs and how to run them.
"""

__version__ = "0.1.0"

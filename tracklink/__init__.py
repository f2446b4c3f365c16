"""tracklink: Spark jobs that clean, flatten, deduplicate, link and enrich music catalogue data.

The library works on DataFrames. Sources read landed chart exports and API responses, functions are
column expressions, operators are DataFrame-to-DataFrame steps, plans are the named jobs built from
them, and streaming holds the continuous variants of those jobs.
"""

__version__ = "0.1.0"

"""screenlab: Spark jobs for profiling, screening and preparing drug-response
screen tables.

Operators take and return Spark DataFrames; fitted steps return their fitted
state as small DataFrames.  See the README for the list of jobs.
"""

__version__ = "0.1.0"

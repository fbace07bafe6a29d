"""Move tables between database type systems on Spark and prove nothing changed.

The package profiles source tables, fits them to a target's types, cleans
their values, sets aside rows a target would refuse, loads them in
restartable jobs and reconciles row counts, cells and query answers between
source and target.  Every function takes and returns DataFrames; rows stay on
the executors and only schema-sized metadata reaches the Spark driver.
"""

__version__ = "0.1.0"

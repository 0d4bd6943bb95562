"""repolens: Spark-native analytics over software-repository metadata and activity.

The package turns raw harvests (landed API pages, ledgers, CSV lookups, an
event archive) into clean repository tables and then profiles, tests, models
and clusters them.  Every operator is a function from DataFrames to
DataFrames that takes column names as arguments, so the same code runs on a
laptop or on a large cluster.
"""

__version__ = "0.1.0"

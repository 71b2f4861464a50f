"""hourlyframe: hourly weather time series on Spark.

Requests (a location, a date range, switched-on variable groups and a
resolution) become archive calls; landed archive answers are decoded into
typed hourly tables, aligned on time, rolled up to days or months and
written as datasets.  Everything is expressed with DataFrame operations so
that Catalyst plans the scans, shuffles and aggregations.
"""

__version__ = "0.1.0"

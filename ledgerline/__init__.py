"""ledgerline: a Spark-native lending warehouse.

It keeps change histories of raw customer, application, loan and payment
extracts, builds versioned dimensions, an incrementally loaded payment fact
and a fiscal calendar, checks data quality and reports portfolio metrics.
Every step is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"

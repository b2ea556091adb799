"""Loan-risk analytics on Spark.

Builds the wide loan feature table from raw lending tables, cleans and
target-encodes the eleven model inputs, trains and applies a boosted-tree
first-payment-default classifier, and measures model quality.  Every step is
a DataFrame or MLlib job, so the same operators run over a stored table or a
stream of applications.
"""

__version__ = "0.1.0"

"""Housing affordability analytics on Spark.

How many square metres does one year of median income buy in each French commune? The package
reconstructs sales from the public transaction files, computes prices, joins them to incomes and
ranks the result. See the README for an overview.
"""

__version__ = "0.1.0"

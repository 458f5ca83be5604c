"""tabforge: batch tabular ETL, profiling, cleaning, feature engineering and model
selection as composable Spark DataFrame jobs.

Every operator takes and returns DataFrames (or small dictionaries of learned
statistics) and chains with ``DataFrame.transform``. The heavy lifting always
runs as Spark jobs: scans, joins, aggregations, windows and MLlib fits.
"""

__version__ = "0.1.0"

"""cohortkit: clinical cohort, feature and multi-site learning jobs on Spark.

Raw hospital and intensive-care tables go in; labelled cohorts, cleaned event
tables, bucketed time series, feature tables and per-site model metrics come
out.  Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and the work stays on the executors.
"""

__version__ = "0.1.0"

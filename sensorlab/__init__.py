"""sensorlab: Spark jobs for labelled sensor readings.

The package profiles each class of a labelled table (missing values, mean,
min, median, max, mode, variance), computes box-plot numbers, correlations
and whole-table totals, ingests delivered CSV files, splits data
reproducibly, and trains and evaluates classifiers.  Every job is a lazy
DataFrame plan; nothing reads input rows into the Python driver.

Layout:

* ``functions`` - column expressions shared by every job (name quoting,
  NaN handling, label tests, number parsing).
* ``sources``   - table readers, delivered-CSV parsing and table sinks.
* ``operators`` - DataFrame-to-DataFrame operators (statistics, quantiles,
  box plots, correlation, totals, evaluation, models).
* ``plans``     - end-to-end jobs that read a folder of tables and return
  the result table.
* ``streaming`` - Structured Streaming versions of the running totals,
  audits, ingest and scoring jobs.
"""

__version__ = "0.1.0"

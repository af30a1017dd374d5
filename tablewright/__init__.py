"""tablewright: DataFrame jobs that turn raw, messy tables into clean tables and reports.

The package is organised by what the code does:

* ``sources``   – reading stored tables, positional CSV files, and HTML tables held in a column.
* ``functions`` – Column-level helpers (text splitting, lenient number parsing, classifiers).
* ``operators`` – table-level building blocks (ranking, profiling, statistics, joins, reshaping).
* ``plans``     – the end-to-end jobs: retail store, epidemic rates, property sales, schedules and
  home advantage, home runs and weather, plant emissions, payroll, clustering.
* ``streaming`` – the incremental sales-file loader built on Structured Streaming.

Every job is a plain function from DataFrames to a DataFrame, so Catalyst sees and optimises the
whole plan.
"""

__all__ = ["session"]

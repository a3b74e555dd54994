"""txnflow: Spark-native preparation and analysis of card-transaction tables.

The package is organised by role:

* ``sources``   -- loading the raw tables and landed feed files (CSV, JSON lines, ZIP archives).
* ``functions`` -- column expressions (time arithmetic, calendar fields, clipping, thresholds).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedupe, repeats, reversals, rolling
  windows, profiles, histograms, folds, feature preparation, model selection).
* ``plans``     -- end-to-end jobs over a data folder, one function per job.
* ``streaming`` -- Structured Streaming versions of the curation and monitoring jobs.

Every operator is lazy and returns a DataFrame; nothing table-sized is collected to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

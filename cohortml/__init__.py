"""cohortml: ICU outcome cohorts, features, models and note text on Spark DataFrames.

The package turns raw intensive-care stay exports and clinical notes into a
study cohort (each patient's latest scored stay), standardized feature vectors,
repeatable splits and class-balanced samples, trains linear SVM, logistic and
random-forest classifiers, and compares them by areas under the ROC and
precision-recall curves. Note text becomes term indices, counts and TF-IDF
vectors. Every step is a DataFrame transformation, so Catalyst plans it and the
work spreads over the cluster; only model-sized values (statistics, weights,
trees, partition totals) reach the Spark driver.

Subpackages:

* ``sources``   -- reading raw tables (Parquet or headered CSV) and registering views
* ``functions`` -- column expressions: lenient parsing, encodings, hashes, vectors
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- the study's jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming versions of the ingest and cohort jobs
"""

__version__ = "0.1.0"

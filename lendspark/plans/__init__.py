"""Jobs: functions that take a SparkSession and a data directory, read tables, apply operators and write results.

Every job returns its main result as a DataFrame. Jobs that write take an output directory and overwrite only their
own named outputs in it; the default is a new directory under `spark.checkpoint.dir`.

Scoring jobs use the data directory's active model, or the one saved in `model_dir`. Decision jobs take the
review band's thresholds as `review_from` and `decline_from`.

`sql/` contains portable SQL reference implementations of most jobs, which the tests compare results against.
"""

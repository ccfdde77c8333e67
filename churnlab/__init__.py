"""churnlab: Spark-native analytics for binary-outcome tables such as staff attrition.

The package profiles and cleans tables, derives features, runs hypothesis tests,
makes reproducible stratified splits, trains and tunes tree models, scores rows,
and evaluates and explains the results.  Everything is a DataFrame operator or a
``pyspark.ml`` stage, so the work runs on the cluster and composes with
``df.transform`` and ``Pipeline``.

Layout:

* ``churnlab.functions``  column expressions (safe division, number repair, bins, hashes)
* ``churnlab.sources``    tables, CSV and workbook readers, run records, saved models
* ``churnlab.operators``  cleaning, features, profiling, tests, splits, models, evaluation, explanation
* ``churnlab.plans``      whole jobs (clean, prepare, train, evaluate, score, report) over table folders
* ``churnlab.streaming``  continuous scoring of arriving requests
"""

__version__ = "0.1.0"

"""riskfold: credit-default risk analytics as Spark DataFrame operators.

The package turns a table of loan applications and a log of model scores into
data-quality profiles, a cleaned dashboard mart, default-rate reports,
significance tests, trained classifiers and model-quality reports.  Every step
is a DataFrame-to-DataFrame function so that Catalyst can fuse, prune and push
down the whole plan; only bounded aggregates (one row of counts, a handful of
model parameters) ever reach the driver.

Sub-packages:

* ``sources``   - declared schemas, table readers, CSV ingest, snapshot folders
* ``functions`` - Column-level building blocks (bands, rates, p-values)
* ``operators`` - DataFrame operators (quality, features, reports, tests, models)
* ``plans``     - end-to-end jobs that read the tables from a folder
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

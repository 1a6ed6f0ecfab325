"""basketcast: purchase-propensity analytics on Spark.

From a shop's customers, catalogue and order history the library builds a labelled
customer x product x month panel, derives lag, rolling, seasonal and encoded-id
features, balances and splits the rows reproducibly, trains and tunes a gradient-boosted
classifier, evaluates it, scores batches or streams of requests, and reports catalogue
listings and sales summaries.  Every step is a DataFrame transformation, an MLlib
pipeline or a Structured Streaming query.

Layout:
  sources/    table schemas and readers, CSV/JSON/Parquet artefacts, JDBC scans
  functions/  reusable column expressions
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      end-to-end jobs over a folder of tables, taking (spark, base_dir)
  streaming/  incremental versions of the jobs over arriving rows
"""

__version__ = "0.1.0"

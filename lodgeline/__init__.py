"""lodgeline: validate, clean and model rental-listing snapshots with Spark.

The package turns raw listings deliveries (CSV files or Parquet tables) into
validated, typed, model-ready tables and a price model, using only the
DataFrame, Structured Streaming and Spark ML APIs.

Sub-packages:

* ``functions``  -- ``Column -> Column`` cleaners (flags, lists, text, money,
  dates, zip codes).
* ``operators``  -- ``DataFrame -> DataFrame`` transforms: filters, duplicate
  audits, the rule suite and gate, cleaning, feature derivation, ranking and
  the price model.
* ``sources``    -- CSV and partitioned Parquet readers and writers.
* ``streaming``  -- incremental, restartable ingestion of landing files.
* ``plans``      -- end-to-end jobs and the named queries over the tables.
"""

from lodgeline.spec import LISTINGS, ListingsSpec

__all__ = ["LISTINGS", "ListingsSpec"]

"""Batch and streaming analytics for customer, purchase, call, sensor and text data.

The package is a set of DataFrame functions built on Spark's own
expressions:

* ``spendscope.sources``: CSV, text and Parquet readers and writers, record
  types and the shared output folder.
* ``spendscope.functions``: column expressions (parsing, customer
  enrichment, money and temperature measures, UTC time keys, tokenisers).
* ``spendscope.operators``: table operators (ordered derivations, unions,
  top-k, size-checked broadcasts, distributed exact medians, repeatable
  random generation).
* ``spendscope.plans``: the jobs, each ``(spark, data_dir) -> DataFrame``.
* ``spendscope.streaming``: the same reports kept current over streams.
"""

__version__ = "0.1.0"

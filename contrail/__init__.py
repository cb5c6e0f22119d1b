"""contrail: airline on-time analytics on Apache Spark.

Reads the yearly airline on-time files as delivered (29 comma-separated text
fields, optional and repeated headers, ``NA`` for missing values), validates
and types them, and ranks carriers by on-time probability, airports by mean
taxi time and cancellation reasons by count, over all years or growing year
prefixes, in batch or as files keep landing.

Entry points: ``contrail.plans.catalog`` (reports over a folder of tables),
``contrail.plans.jobs`` and ``python -m contrail`` (end-to-end jobs), and
``contrail.operators`` (DataFrame-to-DataFrame building blocks).
"""

__version__ = "0.1.0"

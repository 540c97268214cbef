"""Jobs that connect operators to storage.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds the raw tables.
Jobs that also take ``warehouse_dir`` store their tables there and reuse existing fact tables.
If it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""

DEFAULT_CARRIER = "WN"
DEFAULT_MONTH = "2023-07"
DEFAULT_FUEL_PCT = 10.0

BASELINE = "baseline"
SHOCKED = "shocked"

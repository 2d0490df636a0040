"""Corpus Parquet tables and their expected columns. Additional columns are allowed.

- ``documents``: ``doc_id``, ``text`` and, for training, ``lang``
- ``labels``: ``doc_id`` and ``quality``, 1 or 0
- ``benchmark``: ``item_id`` and ``text``
- ``pages``: ``page_id``, ``url`` and ``html``
- ``embeddings``: ``vec_id`` and ``embedding``, an array of floats or doubles
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic third of ``doc_id`` values as held out from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1

"""Shared helpers: reading tables, bounded Arrow batches, folds of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.session import new_run_dir

#: Rows that one Arrow batch may hold. Texts can be megabytes long, so Spark's default of
#: 10,000 rows a batch could exceed a worker's memory.
ROWS_PER_BATCH = 256
FOLDS = 5

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep_result(result: DataFrame, label: str, folder: str) -> DataFrame:
    """Store ``result`` in a new folder and remove ``folder``, which the same run made for steps to it."""
    spark = result.sparkSession
    kept = new_run_dir(spark, label)
    result.write.parquet(f"{kept}/rows")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return spark.read.parquet(f"{kept}/rows")


def map_batches(
    frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``frame.mapInArrow`` with small batches, so that long texts fit in memory."""
    spark = frame.sparkSession
    if int(spark.conf.get(_BATCH_SETTING)) > ROWS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, ROWS_PER_BATCH)
    return frame.mapInArrow(function, schema)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def sample_per_class(frame: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, chosen by a hash of ``key``.

    The same rows are chosen on every run. Classes with fewer rows come back whole.
    """
    sizes = frame.groupBy(label).count().collect()
    parts = 1 << 30
    chosen = F.lit(False)
    for size in sizes:
        share = min(1.0, rows / size["count"])
        draw = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
        chosen = chosen | (F.col(label).eqNullSafe(F.lit(size[label])) & (draw < int(share * parts)))
    return frame.where(chosen)

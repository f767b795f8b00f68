"""Run NumPy code on the executors over size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.runtime import ship_package

# Intermediate arrays use tens of bytes of memory per byte of text, so batches must be small.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set the Arrow batch size limit if unset."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    ship_package(spark)


def map_batches(rows: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply `func` to the columns of each batch. It must return columns in `schema` order."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of row tuples. It must yield tuples of columns."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for result in func(tuples):
            yield pa.record_batch(list(result), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    prepare_workers(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, result_type)

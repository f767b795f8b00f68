"""Utilities for Spark sessions, shared scratch storage and concurrent actions."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 16

Save = Callable[[DataFrame], DataFrame]

_shipping = threading.Lock()
_contexts_with_package = weakref.WeakSet()


def get_session(app_name: str = "pagetide") -> SparkSession:
    """Get or create a session. Master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def session_with_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Create a session with the configuration of `spark`, using `defaults` for unset keys.

    Jobs running concurrently in `spark` are not affected.
    """
    session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it schedules no tasks."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under the shared location that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out, and then gets a folder until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_root and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not checkpoint_root:
            checkpoint_root = tempfile.mkdtemp(prefix="pagetide-")
            atexit.register(shutil.rmtree, checkpoint_root, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per SparkContext, so tasks can import it."""
    package = Path(__file__).parent
    with _shipping:
        if spark.sparkContext in _contexts_with_package or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in (*package.rglob("*.py"), *package.rglob("*.txt")):
                archive.writestr(
                    path.relative_to(package.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.create_file("pagetide-workers.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder / "pagetide-workers.zip")
        _contexts_with_package.add(spark.sparkContext)


def stage_as_parquet(
    rows: DataFrame, location: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    rows.write.parquet(location, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, purpose: str = "table") -> DataFrame:
    """Stage `rows` in shared scratch storage, so they can be read after their query returns.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    """
    return stage_as_parquet(rows, scratch_folder(rows.sparkSession, purpose))


def materialize_together(first_df: DataFrame, second_df: DataFrame) -> list[DataFrame]:
    """Materialize two DataFrames in one job, so they can share scans and shuffles.

    Each is written to separate files, so reading one skips the other. Columns with the same name
    must have the same type.
    """
    tagged = first_df.withColumn("part", F.lit(0)), second_df.withColumn(
        "part", F.lit(1)
    )
    staged = materialize(tagged[0].unionByName(tagged[1], allowMissingColumns=True))
    return [
        staged.filter(F.col("part") == part).select(*df.columns)
        for part, df in enumerate((first_df, second_df))
    ]


def materialize_bucketed(
    rows: DataFrame,
    keys: Sequence[str],
    buckets: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Materialize `rows` as a bucketed table, so joins on `keys` shuffle only the other side.

    Defaults to one bucket per core. The table is dropped from the catalog as soon as it has been
    resolved.
    """
    spark = rows.sparkSession
    table_name = f"pagetide_{uuid.uuid4().hex}"
    buckets = buckets or spark.sparkContext.defaultParallelism
    writer = (
        rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, "parquet", path=location or scratch_folder(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, save: Save = materialize, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Save `rows` and collect the named aggregates as observed metrics in the same job."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return save(rows.observe(observation, *metrics)), observation.get


@contextmanager
def staging_area(spark: SparkSession, compression: str | None = None) -> Iterator[Save]:
    """Yield a function that stages DataFrames in shared storage, and delete its tables on exit."""
    with Folder(spark, checkpoint_folder(spark)).workspace() as staging:
        yield lambda rows: stage_as_parquet(
            rows, staging / uuid.uuid4().hex[:12], compression
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks overlap with other work.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

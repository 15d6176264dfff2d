"""Spark session setup, shared scratch storage and partition sizing."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# On-disk bytes per task: task overhead dominates below the minimum; tasks spill above the maximum.
MIN_TASK_BYTES = 100 << 10
MAX_TASK_BYTES = 32 << 20
MAX_TASKS = 50_000
# Task count multiplier for sorts, where rows take far more space than they do on disk.
SORT_FAN_OUT = 8
# On-disk bytes per micro-batch, so that a stream processes a backlog in resumable steps.
BATCH_BYTES = 8 << 30

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
_UNKNOWN_SIZE = 2**63 - 1
_MAX_CONCURRENT_ACTIONS = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TEXT_COLUMNS = 9
_MIN_TEXT_COLUMN_RATIO = 0.8
# Names repeat throughout a file, but their cardinality overflows Parquet's default 1 MB dictionary.
_TEXT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(4 << 20),
}

_written_in_scope: ContextVar[list[str]] = ContextVar("written_in_scope")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any classic (non-Connect) session also works."""
    builder = SparkSession.builder.appName("leafledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Each sort and aggregate in a task first zeroes a memory page, up to 64 MB by default.
            "spark.buffer.pageSize": "2m",
            # Otherwise a combined write of small tables would process them serially in one task.
            "spark.sql.unionOutputPartitioning": "false",
            # Skip the pre-write sort for tasks that write to only a few buckets.
            "spark.sql.maxConcurrentOutputFileWriters": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on storage that all executors share and that survives executor loss."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="leafledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def escape_glob_path(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", str(location))


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the directories that `materialize` creates within the block on exit.

    Use it around work whose results are persisted elsewhere, such as in a warehouse. Within the
    block, Spark also deletes shuffle files after each action instead of waiting for garbage
    collection, so a multi-step job needs disk space for its largest step rather than all steps.
    """
    scratch_dirs: list[str] = []
    token = _written_in_scope.set(scratch_dirs)
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP, "false").lower() == "false"
    try:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        yield
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
        _written_in_scope.reset(token)
        for folder in scratch_dirs:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)


def _parquet_options(df: DataFrame, by: Sequence[str] = ()) -> dict[str, str]:
    """Return high-compression options for tables with many, or mostly, string columns.

    Other tables use the session's codec. Spark chooses broadcast joins by on-disk size, and highly
    compressed IDs would make a table with many rows look small enough to broadcast.
    """
    data_types = [dtype for name, dtype in df.dtypes if name not in by]
    is_text_heavy = data_types.count("string") >= min(
        _MIN_TEXT_COLUMNS, _MIN_TEXT_COLUMN_RATIO * len(data_types)
    )
    return _TEXT_PARQUET_OPTIONS if is_text_heavy else {}


def write_with_metrics(
    df: DataFrame, folder: str, *metrics: Column, by: Sequence[str] = ()
) -> dict[str, Any]:
    """Write Parquet to a new directory, optionally partitioned by the ``by`` columns.

    Returns ``n_rows`` and any additional ``metrics`` observed during the write.
    """
    observation = Observation()
    writer = df.observe(observation, F.expr("count(1) AS n_rows"), *metrics).write
    writer = writer.options(**_parquet_options(df, by))
    (writer.partitionBy(*by) if by else writer).parquet(folder)
    return observation.get


def materialize(
    df: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, using ``reader`` if given.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get
    column pruning and accurate size statistics for choosing join strategies.
    """
    spark = reader or df.sparkSession
    folder = new_scratch_path(spark, label)
    df.write.options(**_parquet_options(df)).parquet(folder)
    return _read_back(spark, folder, df)


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the `write_with_metrics` metrics from the same pass."""
    folder = new_scratch_path(df.sparkSession, label)
    observed_metrics = write_with_metrics(df, folder, *metrics)
    return _read_back(df.sparkSession, folder, df), observed_metrics


def _read_back(spark: SparkSession, folder: str, source_df: DataFrame) -> DataFrame:
    _written_in_scope.get([]).append(folder)
    return spark.read.schema(source_df.schema).parquet(escape_glob_path(folder))


def input_bytes(df: DataFrame) -> int | None:
    """Return the total on-disk size of a DataFrame's inputs, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return None if _UNKNOWN_SIZE in sizes else sum(sizes)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's input size is known and within the broadcast threshold."""
    size = input_bytes(df)
    return size is not None and size <= broadcast_limit(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    df: DataFrame, *, all_cores: bool = False, fan_out: int = 1
) -> int:
    """Choose a task count for a DataFrame: one per core, scaling up with input size.

    Small inputs get fewer tasks unless ``all_cores`` is set. ``fan_out`` is the factor by which
    the tasks are expected to expand the data.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(df)
    if size is None:
        return cores
    target_cores = cores if all_cores else min(cores, size // MIN_TASK_BYTES)
    return max(1, target_cores, min(MAX_TASKS, size * fan_out // MAX_TASK_BYTES))


def deal(df: DataFrame, partition_cols: Sequence[str], fan_out: int = 1) -> DataFrame:
    """Repartition across all cores ahead of a row-expanding step, even if the input is small."""
    return df.repartition(
        choose_task_count(df, all_cores=True, fan_out=fan_out), *partition_cols
    )


def repartition_small_input(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a small input to increase parallelism ahead of expensive per-row work.

    Inputs that already scan in parallel are returned unchanged, so large tables are never
    shuffled here.
    """
    size = None if df.isStreaming else input_bytes(df)
    if size is None:
        return df
    target_tasks = choose_task_count(df)
    scan_tasks = 1 + size // _MIN_SPLIT_BYTES
    return (
        df.repartition(target_tasks, *partition_cols)
        if target_tasks > 2 * scan_tasks
        else df
    )


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, to avoid writing small files."""
    size = input_bytes(df)
    return df if size is None else df.coalesce(1 + size // MAX_TASK_BYTES)


def in_parallel(spark: SparkSession, calls: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    calls = list(calls)
    if len(calls) < 2:
        return [call() for call in calls]
    # Wrap each call separately so that each thread gets its own copy of the caller's job properties.
    targets = [inheritable_thread_target(spark)(call) for call in calls]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]

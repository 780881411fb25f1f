"""Create and tune the Spark session for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and disk usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use all cores for small shuffles that are compute-heavy or write many output partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Capturing the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default codegen cache holds. They are cached per class
    # loader, and artifact isolation gives each stream's cloned session a separate loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Each hash table and sorter starts by zeroing a full memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Adaptive query execution (AQE) regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A task that sorts or hashes this many sale lines several times needs well under 1 GB of memory.
ROWS_PER_TASK = 400_000
# Above this task count, shuffle overhead outweighs the cost of larger tasks spilling to disk.
_MOST_TASKS = 1 << 15


def build_session(
    app_name: str = "forecourt",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode: a single JVM with no separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE will not coalesce.

    This is ``spark.sql.shuffle.partitions``, capped at the number of cores in local mode.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark compares with the broadcast threshold. Runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def size_tasks_for(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise scan and shuffle parallelism to one task per ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, so each gets millions of sale lines, which take many
    times that space in every sort and hash table. Unlike ``repartition``, this still allows
    broadcast joins, bucketing and skew handling. ``df`` is counted, so it should be a stored table.
    Only actions that run inside the ``with`` block are affected.
    """
    spark = df.sparkSession
    num_tasks = min(-(-df.count() // ROWS_PER_TASK), _MOST_TASKS)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.files.minPartitionNum": num_cores,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": num_cores,
    }
    override_keys = [
        key
        for key in defaults
        if int(spark.conf.get(key, None) or defaults[key]) < num_tasks
    ]
    return session_settings(spark, dict.fromkeys(override_keys, str(num_tasks)))

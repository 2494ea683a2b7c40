"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "cinderlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports are tuned for.

    Adaptive execution stays on so joins of aggregated sides become broadcast joins
    only after their real size is known, and skewed shuffle partitions get split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream progress and job output.

    It is the folder that ``spark.checkpoint.dir`` names, or the context's checkpoint folder.
    Driver and executors must all reach it, so none is made up here: without one this raises
    ValueError.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")

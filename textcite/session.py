"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are designed around.  Adaptive execution re-plans
# joins from runtime sizes, splits skewed partitions and coalesces small ones;
# UTC keeps day boundaries stable; the UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "textcite",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffles start with about one partition per 512 MB of input, at least
    three per core; adaptive execution merges small ones; input splits are 256 MB; joins broadcast only sides measured below 64 MB at run time;
    a partition five times the median and above 256 MB counts as skewed and is
    split; streaming state lives in RocksDB so large key sets spill to disk.
    """
    partitions = max(3 * total_cores, input_bytes // (512 << 20))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(16 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Operators that cut lineage write there, so it must be a folder every
    executor can reach.  A local session that names none uses the
    ``_checkpoints`` folder of its table warehouse; on a cluster, where that may
    be a folder of one machine, a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    wanted = spark.conf.get("spark.checkpoint.dir", None)
    if not wanted:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        wanted = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(wanted)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder, which every executor reaches."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result is read twice and both reads must see exactly the same
    rows (for example row positions derived from partition layout).  A lost
    executor does not invalidate the written files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rewritten(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read from there.

    Made for loops.  A checkpoint keeps what Spark has derived about its rows, and
    planning the next round takes longer each time; here it starts afresh.  The
    files stay until the checkpoint folder is cleared.
    """
    spark, folder = df.sparkSession, work_folder(df.sparkSession, "round")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

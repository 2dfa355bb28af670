"""Session settings and shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing, skew-join
# splitting and broadcast conversion), ANSI semantics and a fixed session time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "roadlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep streaming progress under it, so on a cluster it must be
    storage every executor sees. It is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/roadlens-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Later steps start from these files and read only the columns they need. Nothing stays
    cached, so a later run over changed inputs never meets old rows.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Like ``stored``, but with rows of equal ``key`` in files of their own bucket.

    Grouping or joining the result by ``key`` then reads each bucket in place instead of
    shuffling it. There are as many buckets as the session has shuffle partitions.
    """
    spark = df.sparkSession
    name, buckets = f"roadlens_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", new_work_path(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes the name out of the catalog; the files stay
    return table

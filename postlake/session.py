"""Session settings and the shared folder that jobs write their tables under."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting must name storage that every executor reaches; it is
    never replaced by a machine-local folder.  Only a local-mode session without
    the setting gets a private temporary folder, which is then recorded as the
    context's checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage such as HDFS or S3"
        )
    root = tempfile.mkdtemp(prefix="postlake-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for one run of a job, under the shared checkpoint folder; Spark creates it."""
    return f"{checkpoint_root(spark)}/postlake/{name}/{uuid.uuid4().hex}"


def build_session(app_name: str = "postlake", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

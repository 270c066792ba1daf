"""Session settings and shared storage locations.

Jobs take the session they are given.  They pin the SQL session time zone to
UTC, because every time in the data model is a UTC instant and hours and
week starts must not depend on the machine's zone.

Intermediate and output tables are written below the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage that survives
the loss of an executor.  A folder of our own is chosen only when the
setting is missing and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Largest generated method, in bytes of bytecode, that whole-stage code
# generation may produce.  The JVM does not compile methods above 8000 bytes
# to machine code, so a longer fused stage (the line parser is one) would run
# interpreted, several times slower; above this limit Spark evaluates the
# operators separately instead.  Spark's own default is 65535.
HUGE_METHOD_LIMIT = "8000"
_SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC, keep adaptive execution on, and keep generated code compilable."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_HUGE_METHOD_LIMIT) == _SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, HUGE_METHOD_LIMIT)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local session gets a fresh folder under the system temporary directory
    and the setting is filled in; a cluster session raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write tables or checkpoints"
        )
    local = tempfile.mkdtemp(prefix="wayfarer-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder.

    Nothing is created here: Spark creates the folder on the first write.
    """
    return f"{shared_dir(spark)}/wayfarer/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: set the context's folder if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/wayfarer/rdd-checkpoints"
    sc.setCheckpointDir(path)
    return path

"""Session helpers: building a session for the command line, and finding shared scratch space.

Intermediate tables and streaming progress are written under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage that every executor
and a restarted driver can reach), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when the cluster names none.

    A folder the caller chose with ``setCheckpointDir`` stays in force; the
    context's own checkpoint folder is set only where none is.
    """
    chosen = spark.sparkContext.getCheckpointDir()
    root = chosen or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not chosen:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/contrail/{name}-{uuid.uuid4().hex[:12]}"


# Generated methods above this size are not JIT-compiled by the JVM; Spark then
# falls back from whole-stage code generation for that stage, which runs faster.
HUGE_METHOD_LIMIT = "8000"


def tune_session(spark: SparkSession) -> SparkSession:
    """Settings for wide plans that type all 29 record fields at once.

    Raises nothing and changes only the code-generation method limit, and
    only while it is still at Spark's default.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
    return spark


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` whose write finished (they hold ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def build_session(app_name: str = "contrail", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-submit or spark-defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
    )
    return builder.getOrCreate()

"""Session helpers: recommended settings and the shared scratch location.

Intermediate tables (model output written once, next states of mutated
tables, stream sinks and checkpoints) live under the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared by all executors.  Only when
that setting is absent, as in a local test session, a fresh local folder is
taken and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ragloom") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    When the session names none (a local test session), a new local folder is
    created and registered so that later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="ragloom-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ragloom/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of the executors.

    Operators that run Python on executors (model calls, the scoring kernel)
    call this before building their plan.  An installed package is left to
    the cluster's environment; a source checkout is zipped once per Spark
    application into the shared checkpoint folder and added with
    ``addPyFile``, which serves it to every executor.
    """
    import io
    import os
    import zipfile

    import ragloom

    context = spark.sparkContext
    key = context.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(ragloom.__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        _SHIPPED.add(key)
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{scratch_path(spark, 'package')}/ragloom.zip"
    jvm = context._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    context.addPyFile(target)
    _SHIPPED.add(key)

"""Session helpers: UTC semantics and a shared work location.

All trip times are UTC wall-clock values. Jobs call :func:`use_utc` so that
hour truncation, date formatting and index names do not depend on the host's
zone.

Jobs that write intermediate or sink output need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
:func:`work_dir` reads it from the session and only falls back to a fresh local
folder when the session has none configured (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make session-zone dependent expressions behave as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on first use if absent.

    ``spark.checkpoint.dir`` is honoured when present. Only when neither it nor
    the context's checkpoint directory is set do we create a local folder and
    register it, which is what tests and single-machine runs need.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = tempfile.mkdtemp(prefix="tripflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    The folder is not created; writers create it. Each call gives a new path,
    so repeated runs never collide and nothing has to be cleaned first.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

"""Durable scratch space for jobs that cut lineage or keep resumable state.

Everything a job writes between stages goes under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system such as HDFS or an object
store), so it survives the loss of any executor. Only when a session has no
checkpoint folder at all and runs locally does this module create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured on first use if unset."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{_CONF_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="hopgraph-ckpt-")
        spark.conf.set(_CONF_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder (not yet created)."""
    path = f"{checkpoint_root(spark)}/hopgraph/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


_made: set[str] = set()


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``scratch_path`` named in this run, and no other."""
    if path not in _made:
        raise ValueError(f"{path} was not made in this run")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    _made.remove(path)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists, in any file system that the session can
    read. Metadata only; errors of the file system are raised."""
    context = SparkSession.getActiveSession().sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(path: str) -> bool:
    """Whether an existing path is a folder, in any file system that the session can read."""
    context = SparkSession.getActiveSession().sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def committed(path: str) -> bool:
    """True when a table was completely written at ``path``: the output
    committer leaves its ``_SUCCESS`` marker only after the job commits."""
    return path_exists(f"{path.rstrip('/')}/_SUCCESS")

"""Where jobs write: folders under the cluster's shared checkpoint location."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh private folder is made and
    registered, as tests do; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if spark.sparkContext.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="funnelchain-")
            spark.sparkContext.setCheckpointDir(d)
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's outputs under the shared folder."""
    return f"{shared_dir(spark)}/funnelchain/{label}-{uuid.uuid4().hex[:12]}"


def input_version(spark: SparkSession, paths) -> str:
    """A short fingerprint of the files under ``paths``.

    Built from each path's qualified name, modification time, total bytes and
    file count (one recursive listing per path, as the file index does), so
    adding, removing or rewriting input files gives a new fingerprint.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        st = fs.getFileStatus(hp)
        cs = fs.getContentSummary(hp)
        parts.append(f"{fs.makeQualified(hp).toString()}|{st.getModificationTime()}|{cs.getLength()}|{cs.getFileCount()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def shared_table_dir(spark: SparkSession, name: str, *key_parts: str) -> str:
    """Folder that holds builds of table ``name`` for one input version and parameter set."""
    key = hashlib.sha1("\n".join(key_parts).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/funnelchain/tables/{name}/{key}"

"""Writers of tables and reports, and the wide matrix format."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _has_success(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> str:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def materialize_parquet(df: DataFrame, path: str, reuse: bool = True) -> DataFrame:
    """Write df once and read it back, cutting the lineage.

    A completed earlier write (marked by the committer's _SUCCESS file) is
    reused, so a rerun after a stop skips finished steps and produces the same
    table.
    """
    spark = df.sparkSession
    if not (reuse and _has_success(spark, path)):
        write_parquet(df, path)
    return spark.read.parquet(path)


def written_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; it is built only if no earlier write there was completed."""
    if not _has_success(spark, path):
        write_parquet(build(), path)
    return spark.read.parquet(path)


def claim_folder(spark: SparkSession, folder: str, version: str) -> None:
    """Note in ``folder`` which inputs and parameters its tables come from; fail if others are noted."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    noted = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_made_from")
    fs = noted.getFileSystem(conf)
    found = [s.getPath().getName() for s in fs.listStatus(noted)] if fs.exists(noted) else []
    if found and found != [version]:
        raise ValueError(f"{folder} holds the results of other inputs or parameters")
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(noted, version))


def completed_builds(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` whose write completed (they hold _SUCCESS), sorted by name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted(st.getPath().getParent().toString() for st in found)


def shared_build(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read a completed build of a table from ``folder``, or build and write a new one.

    Each build goes to its own new sub-folder, so jobs running at the same
    time never write into one another's files; any completed build is a valid
    answer, and the first by name is read.
    """
    done = completed_builds(spark, folder)
    if not done:
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        write_parquet(build(), path)
        done = [path]
    return spark.read.parquet(done[0])


def remove_folders(spark: SparkSession, paths) -> None:
    """Delete folders this run wrote and no longer reads (callers pass only their own)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        hp.getFileSystem(conf).delete(hp, True)


def write_json_report(df: DataFrame, path: str) -> str:
    """A small report (one or a few rows) as one JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_csv_report(df: DataFrame, path: str, order_by=None) -> str:
    """A small result table as one header CSV file, sorted for reading."""
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def matrix_to_wide(matrix: DataFrame, label: str = "state", value: str = "prob") -> DataFrame:
    """Long (from_state, to_state, prob) to one row and one column per state, both sorted by name."""
    wide = matrix.groupBy(F.col("from_state").alias(label)).pivot("to_state").agg(F.first(value))
    return wide.na.fill(0.0).orderBy(label)


def matrix_from_wide(wide: DataFrame, label: str | None = None) -> DataFrame:
    """A labelled square table back to long form (from_state, to_state, prob)."""
    label = label or wide.columns[0]
    states = [c for c in wide.columns if c != label]
    return (
        wide.withColumnRenamed(label, "from_state")
        .unpivot("from_state", states, "to_state", "prob")
        .withColumn("prob", F.col("prob").cast("double"))
    )


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, without the quotes around them."""
    # a comma ends a field if an even number of quotes follows
    quoted = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    bare = F.transform(quoted, lambda x: F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"')))
    return F.when(F.contains(line, F.lit('"')), bare).otherwise(F.split(line, ","))


def cells_from_wide_text(texts: DataFrame) -> DataFrame:
    """Long cells (matrix_id, from_state, to_state, prob) of labelled square CSV texts.

    ``texts`` has ``matrix_id`` and ``csv``: a header of column labels behind an
    empty or named first field, then a line for each row label. Quoted labels may
    hold commas and doubled quotes, but no line breaks. A label without a row keeps its column: its cells
    with the other rows, 0 included, are all there.
    """
    lines = texts.select("matrix_id", F.filter(F.split("csv", "\r?\n"), lambda x: x != "").alias("lines"))
    fields = lines.select(
        "matrix_id",
        csv_fields(F.get("lines", F.lit(0))).alias("labels"),
        F.explode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("line"),
    ).withColumn("fields", csv_fields(F.col("line")))
    cell = F.posexplode(F.slice("fields", 2, F.size("labels") - 1)).alias("at", "prob")
    return fields.select("matrix_id", "labels", F.get("fields", F.lit(0)).alias("from_state"), cell).select(
        "matrix_id", "from_state", F.get("labels", F.col("at") + 1).alias("to_state"), F.col("prob").cast("double").alias("prob")
    )

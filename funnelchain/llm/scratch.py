"""Intermediate tables of one job, kept in the cluster's shared folder while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelchain.sources.storage import new_run_dir


class Scratch:
    """Writes tables and reads them back, which cuts their lineage: a lost executor re-reads files.

    On leaving the block, every table but those written with ``keep`` is deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.dir, self.made = spark, new_run_dir(spark, label), []

    def table(self, df: DataFrame, keep: bool = False) -> DataFrame:
        path = f"{self.dir}/{len(self.made)}"
        self.made.append((path, keep))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, count: int) -> None:
        """Delete the oldest ``count`` tables that are still there and not kept."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for i, (path, keep) in enumerate(self.made[:count]):
            if not keep:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
                self.made[i] = (path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        self.drop(len(self.made))

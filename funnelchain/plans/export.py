"""CSV reports in the customary folder layout and headers.

Layout under the report folder:
    absorption_probabilities.csv            ,DROP,PURCHASE
    expected_steps_to_absorption.csv        ,expected_steps
    segments/<segmentation>/absorption_probabilities.csv      segment,state,DROP,PURCHASE
    segments/<segmentation>/expected_time_to_absorption.csv   segment,state,expected_time_seconds_PURCHASE,expected_time_seconds_DROP
    segments/<segmentation>/expected_steps_to_absorption.csv  segment,state,expected_steps_PURCHASE,expected_steps_DROP
    items/absorption_probabilities.csv      itemid,sessions,purchase_prob,drop_prob
    items/expected_time_to_absorption.csv   itemid,expected_time_seconds_PURCHASE,expected_time_seconds_DROP
    items/expected_steps_to_absorption.csv  itemid,expected_steps_PURCHASE,expected_steps_DROP

Reports are small (one row per chain and state), so each is written as one
CSV part by Spark and the part is then renamed to the report's file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchain.config import SEGMENTATIONS
from funnelchain.operators import markov, segments
from funnelchain.sources import sinks

SEG_KEYS = segments.SEG_KEYS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_single_csv(df: DataFrame, path: str, order_by) -> str:
    """Write a small table as exactly one header CSV file at ``path``."""
    spark = df.sparkSession
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        # completed by an earlier run into the same folder
        return path
    staging = f"{path}.parts"
    sinks.write_csv_report(df, staging, order_by)
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    fs.mkdirs(target.getParent())
    fs.rename(parts[0], target)
    fs.delete(src_dir, True)
    return path


def write_csv_per_value(df: DataFrame, column: str, paths: dict, order_by) -> list[str]:
    """Write one header CSV file per value of ``column`` (to ``paths[value]``) in one Spark job.

    The table is small: it is written once, partitioned by ``column``, and each
    value's single part file is moved to its report path. A value with no rows
    still gets its (header-only) file.
    """
    spark = df.sparkSession
    todo = {v: p for v, p in paths.items() if not _fs(spark, p)[0].exists(_fs(spark, p)[1])}
    if todo:
        staging = f"{next(iter(todo.values()))}.by_{column}"
        (
            df.where(F.col(column).isin(list(todo)))
            .coalesce(1)
            .sortWithinPartitions(column, *order_by)
            .write.mode("overwrite")
            .option("header", True)
            .partitionBy(column)
            .csv(staging)
        )
        fs, src_dir, jvm = _fs(spark, staging)
        for value, path in todo.items():
            sub = jvm.org.apache.hadoop.fs.Path(f"{staging}/{column}={value}")
            parts = [st.getPath() for st in fs.listStatus(sub) if st.getPath().getName().startswith("part-")] if fs.exists(sub) else []
            if parts:
                target = jvm.org.apache.hadoop.fs.Path(path)
                fs.mkdirs(target.getParent())
                fs.rename(parts[0], target)
            else:
                write_single_csv(df.where(F.col(column) == value).drop(column), path, order_by)
        fs.delete(src_dir, True)
    return list(paths.values())


def outcome_values(outcomes: DataFrame, keys, value: str) -> DataFrame:
    """One row per key and state with ``value`` for purchases and for drops."""
    return segments.side_by_side(outcomes, keys, value, (f"{value}_purchase", f"{value}_drop"))


def _headed(df: DataFrame) -> DataFrame:
    """Columns as report headers name them: outcomes in capitals."""
    names = {"purchase_prob": "PURCHASE", "drop_prob": "DROP"}
    names |= {c: c.removesuffix(o) + o.upper() for c in df.columns for o in ("purchase", "drop") if c.endswith(f"_{o}")}
    first = [c for c in ("segmentation", "segment", "state", "itemid") if c in df.columns]
    rest = [c for c in df.columns if c not in first]
    if "drop_prob" in rest:
        rest = ["drop_prob", "purchase_prob"]
    return df.select(*first, *rest).withColumnsRenamed(names)


def write_global_report(table: DataFrame, name: str, folder: str) -> list[str]:
    """A report of the global chain, one row per state."""
    return [write_single_csv(_headed(table).withColumnRenamed("state", ""), f"{folder}/{name}.csv", [""])]


def write_segment_reports(table: DataFrame, name: str, folder: str) -> list[str]:
    """A report for each segmentation, one row per segment and state."""
    paths = {seg: f"{folder}/segments/{seg}/{name}.csv" for seg in SEGMENTATIONS}
    return write_csv_per_value(_headed(table), "segmentation", paths, ["segment", "state"])


def write_item_report(table: DataFrame, name: str, folder: str) -> list[str]:
    """A report of the top items, sorted by item; probabilities keep their names."""
    return [write_single_csv(table if "sessions" in table.columns else _headed(table), f"{folder}/items/{name}.csv", ["itemid"])]


def segment_values(ws, value: str) -> DataFrame:
    return outcome_values(ws.seg_outcomes, SEG_KEYS, value)


def item_values(ws, value: str) -> DataFrame:
    """``value`` of each top item for both outcomes; null where the item has no such session."""
    top = ws.top_item_metrics.select("itemid")
    return top.join(outcome_values(ws.top_item_outcomes, ["itemid"], value).drop("state"), "itemid", "left")


ABSORPTION, STEPS, TIME = "absorption_probabilities", "expected_steps_to_absorption", "expected_time_to_absorption"


def write_item_reports(ws, folder: str) -> list[str]:
    """The 3 reports of the top items."""
    return [
        *write_item_report(ws.top_item_metrics, ABSORPTION, folder),
        *write_item_report(item_values(ws, "expected_time_seconds"), TIME, folder),
        *write_item_report(item_values(ws, "expected_steps"), STEPS, folder),
    ]


def write_reports(ws, folder: str) -> list[str]:
    """Write the 2 global, 4 x 3 segment and 3 item CSV reports; returns the paths."""
    segment = lambda table: ws.stage(table)  # computed once, then cut into a file for each segmentation
    return [
        *write_global_report(ws.absorption(), ABSORPTION, folder),
        *write_global_report(ws.steps(), STEPS, folder),
        *write_segment_reports(segment(markov.absorption_probabilities(ws.seg_solution, SEG_KEYS)), ABSORPTION, folder),
        *write_segment_reports(segment(segment_values(ws, "expected_time_seconds")), TIME, folder),
        *write_segment_reports(segment(segment_values(ws, "expected_steps")), STEPS, folder),
        *write_item_reports(ws, folder),
    ]


def reported(ws, table: DataFrame, write, name: str) -> DataFrame:
    """``table``, after it was also written as the report ``name``."""
    table = ws.stage(table)
    write(table, name, ws.path("reports"))
    return table


def csv_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all global, segment and item reports as CSV files; returns (report, path, rows) per file."""
    from funnelchain.plans.workspace import Workspace

    ws = Workspace(spark, data_dir)
    folder = ws.path("reports")
    written = write_reports(ws, folder)
    rows = []
    for path in written:
        n = spark.read.option("header", True).csv(path).count()
        rows.append((path[len(folder) + 1 :], path, n))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")

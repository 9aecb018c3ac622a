"""Readers of the raw and stored inputs, always with declared schemas.

Tables are Parquet files named ``<name>.parquet`` inside a data folder; CSV
exports of the same tables can be read with the ``*_csv`` variants, which pick
columns by name (an explicit CSV schema would bind by position).
"""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchain.functions import schemas
from funnelchain.functions.expressions import parse_utc_text

PROPERTY_FILES = ("item_props_1", "item_props_2")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_web_events(spark: SparkSession, data_dir: str, name: str = "web_events") -> DataFrame:
    """Raw clickstream: timestamp (epoch ms), visitorid, event, itemid, transactionid."""
    return read_table(spark, data_dir, name, schemas.RAW_EVENTS)


def read_item_properties(
    spark: SparkSession, data_dir: str, names: Iterable[str] = PROPERTY_FILES
) -> DataFrame:
    """The item property change log, split over several files, read as one table."""
    frames = [read_table(spark, data_dir, n, schemas.ITEM_PROPERTIES) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_matrix_cells(spark: SparkSession, data_dir: str, name: str = "matrix_cells") -> DataFrame:
    """Supplied transition matrices in long form (matrix_id, from_state, to_state, prob)."""
    return read_table(spark, data_dir, name, schemas.MATRIX_CELLS)


def read_stored_journeys_raw(spark: SparkSession, data_dir: str, name: str = "stored_journeys") -> DataFrame:
    """A stored journeys file exactly as written (times still text)."""
    return read_table(spark, data_dir, name, schemas.STORED_JOURNEYS)


def parse_journey_times(df: DataFrame) -> DataFrame:
    """Turn the four time texts of a stored journeys table into UTC timestamps."""
    for c in ("session_start_ts", "session_end_ts", "from_ts", "to_ts"):
        df = df.withColumn(c, parse_utc_text(c))
    return df


def read_stored_journeys(spark: SparkSession, data_dir: str, name: str = "stored_journeys") -> DataFrame:
    """A stored journeys file with its times parsed as UTC timestamps."""
    return parse_journey_times(read_stored_journeys_raw(spark, data_dir, name))


def csv_headers(spark: SparkSession, paths) -> dict[tuple[str, ...], list[str]]:
    """The column names of CSV files, each with the files that have them in this order.

    ``paths`` name files or folders, or are patterns of them. Only the first line of
    each file is read here; compressed files are known by their ending.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    found: dict[tuple[str, ...], list[str]] = {}
    for path in [paths] if isinstance(paths, str) else paths:
        pattern = jvm.org.apache.hadoop.fs.Path(path)
        fs = pattern.getFileSystem(conf)
        matches = fs.globStatus(pattern)
        if not matches:
            raise FileNotFoundError(path)
        for match in matches:
            files = fs.listFiles(match.getPath(), True)
            while files.hasNext():
                file = files.next()
                if file.getLen() == 0 or file.getPath().getName().startswith(("_", ".")):
                    continue
                codec, stream = codecs.getCodec(file.getPath()), fs.open(file.getPath())
                lines = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
                lines = jvm.java.io.BufferedReader(lines)
                names = next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), [])
                lines.close()
                found.setdefault(tuple(names), []).append(file.getPath().toString())
    return found


def _csv_by_name(spark: SparkSession, paths, schema) -> DataFrame:
    """Columns of ``schema`` from CSV files with a header, found by name in each file.

    Files may order their columns differently and have others besides; a column that
    a file lacks is null there. Quoted fields may hold commas, doubled quotes and line
    breaks. Empty fields are null; every other text is kept as it is, blanks at its
    ends included. Files are read in splits unless one of the same layout has a line
    break inside a field.
    """
    out = spark.createDataFrame([], schema)
    for names, files in csv_headers(spark, paths).items():
        # a field that goes on in the next line leaves its line with an odd number of quotes
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        broken = not spark.read.text(files).where(quotes % 2 == 1).isEmpty()
        by_place = ", ".join(f"c{i} string" for i in range(len(names)))
        reader = spark.read.schema(by_place).option("header", True).option("escape", '"').option("multiLine", broken)
        place = {name: f"c{i}" for i, name in reversed(list(enumerate(names)))}
        value = lambda f: F.nullif(F.col(place[f.name]), F.lit("")) if f.name in place else F.lit(None).cast("string")
        out = out.union(reader.csv(files).select([value(f).try_cast(f.dataType).alias(f.name) for f in schema.fields]))
    return out


def read_events_csv(spark: SparkSession, paths) -> DataFrame:
    """Raw clickstream from header CSV files; the five columns are picked by name."""
    return _csv_by_name(spark, paths, schemas.RAW_EVENTS)


def read_item_properties_csv(spark: SparkSession, paths) -> DataFrame:
    """Property change log from one or more header CSV files, picked by name."""
    return _csv_by_name(spark, paths, schemas.ITEM_PROPERTIES)


def read_journeys_csv(spark: SparkSession, paths) -> DataFrame:
    """A journeys CSV written by an earlier run, times parsed as UTC."""
    return parse_journey_times(_csv_by_name(spark, paths, schemas.STORED_JOURNEYS))

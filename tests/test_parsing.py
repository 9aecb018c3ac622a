"""Parsing of numbers and times, and labels that are missing."""

import datetime as dt

from pyspark.sql import functions as F

from funnelchain.functions.expressions import parse_utc_text, whole_number
from funnelchain.operators import segments
from funnelchain.sources import sinks


def test_only_whole_values_are_numbers(spark):
    cases = {
        "12": 12, "12.0": 12, " 12": 12, "1e3": 1000, "1.20e1": 12, "120e-1": 12, "+7": 7, "-3.": -3, ".0": 0, "0e-50": 0,
        "12.5": None, "12.00000000001": None, "1e-11": None, "abc": None, "": None, ".": None, "NA": None, None: None,
        "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "1e300": None, "1 2": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string").select("text", whole_number("text").alias("n"))
    assert {r.text: r.n for r in df.collect()} == cases


def test_times_without_offset_are_utc_in_any_session(spark):
    texts = ["2026-03-01 12:00:00", "2026-03-01 12:00:00.000", "2026-03-01T12:00:00Z", "2026-03-01 14:00:00+02:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in [*texts, "soon", None]], "text string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_utc_text("text"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [int(dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp())] * 4 + [None] * 2


def test_sessions_without_repeat_flag_are_neither_new_nor_repeat(spark):
    rows = [("a", 1, True), ("b", 1, False), ("c", 1, None)]
    journeys = spark.createDataFrame(rows, "visitorid string, session_id long, is_repeat boolean").selectExpr(
        "*", "'START' from_state", "'DROP' to_state", "1D delta_seconds", "false has_purchase_in_session"
    )
    labels = journeys.selectExpr("visitorid", "session_id", "'x' new_repeat", "'c' category", "'low' purchase_rate", "'single' single_vs_multiple")
    cells = segments.segment_cells(journeys, labels).where("segmentation = 'new_repeat'")
    assert {r.segment: r["count"] for r in cells.collect()} == {"repeat": 1, "new": 1}


def test_wide_matrix_keeps_every_state(spark, tmp_path):
    rows = [("START", "SEARCH", 1.0), ("SEARCH", "DROP", 0.25), ("SEARCH", "START", 0.75), ("DROP", "DROP", 1.0)]
    long = spark.createDataFrame(rows, "from_state string, to_state string, prob double")
    wide = sinks.matrix_to_wide(long)
    assert wide.columns == ["state", "DROP", "SEARCH", "START"]
    sinks.write_csv_report(wide, str(tmp_path / "wide.csv"))
    back = sinks.matrix_from_wide(spark.read.option("header", True).csv(str(tmp_path / "wide.csv")))
    assert {tuple(r) for r in back.where("prob <> 0").collect()} == set(rows)

"""Staged journeys builds and journeys shared between jobs over the same inputs."""

import os

from funnelchain.config import FunnelConfig
from funnelchain.functions import schemas
from funnelchain.plans.workspace import Workspace
from funnelchain.sources import sinks
from tests.builders import BASE_MS, edge_case_raw

JOURNEY_KEY = ["visitorid", "session_id", "step"]


def _write_inputs(spark, folder):
    """The made-up edge-case log plus a property log in the table layout a job reads."""
    edge_case_raw(spark).write.parquet(f"{folder}/web_events.parquet")
    props = [(BASE_MS, "10", "categoryid", "200"), (BASE_MS, "11", "categoryid", "300")]
    spark.createDataFrame(props[:1], schemas.ITEM_PROPERTIES).write.parquet(f"{folder}/item_props_1.parquet")
    spark.createDataFrame(props[1:], schemas.ITEM_PROPERTIES).write.parquet(f"{folder}/item_props_2.parquet")


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staged_build_equals_whole_plan(spark, tmp_path):
    folder = str(tmp_path / "data")
    _write_inputs(spark, folder)
    ws = Workspace(spark, folder, out_dir=str(tmp_path / "run"), share_journeys=False)
    staged = ws.journeys
    whole = Workspace(spark, folder, materialize=False).journeys.select(*staged.columns)
    assert staged.count() == 15  # edges of the six kept sessions: 3 + 2 + 2 + 4 + 3 + 1
    assert _same_rows(staged, whole)
    # the build's intermediates are removed once journeys are written
    assert os.listdir(tmp_path / "run" / "_staged") == []


def test_journeys_shared_until_inputs_change(spark, tmp_path):
    folder = str(tmp_path / "data")
    _write_inputs(spark, folder)
    first = Workspace(spark, folder)
    key = first.journeys_dir
    rows = first.journeys.collect()
    again = Workspace(spark, folder)
    assert again.journeys_dir == key
    assert sinks.completed_builds(spark, key) == sinks.completed_builds(spark, again.journeys_dir)
    assert len(sinks.completed_builds(spark, key)) == 1
    assert sorted(again.journeys.collect()) == sorted(rows)
    # other parameters get their own build
    assert Workspace(spark, folder, FunnelConfig(gap_minutes=60)).journeys_dir != key
    # a new input file changes the fingerprint, and the new build sees the new rows
    extra = [(BASE_MS + 50_000_000, "9", "view", "10", None), (BASE_MS + 50_001_000, "9", "view", "11", None)]
    spark.createDataFrame(extra, schemas.RAW_EVENTS).write.mode("append").parquet(f"{folder}/web_events.parquet")
    changed = Workspace(spark, folder)
    assert changed.journeys_dir != key
    # two views in a row collapse to one state: START -> VIEW -> DROP
    assert changed.journeys.where("visitorid = '9'").count() == 2

"""The end-to-end preparation and modelling run.

Every step writes its table or report under one output folder; a step whose
output was completed by an earlier run into the same folder is reused, so a
rerun after a stop resumes and produces the same outputs. Journeys are
persisted as Parquet once and every model reads them from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchain.config import FunnelConfig
from funnelchain.operators import markov, quality
from funnelchain.plans import export
from funnelchain.plans.workspace import SEG_KEYS, Workspace
from funnelchain.sources import sinks, storage, tables


def global_report(spark: SparkSession, data_dir: str, cfg: FunnelConfig | None = None) -> DataFrame:
    """Purchase and drop probability and expected steps per transient state of the global chain."""
    ws = Workspace(spark, data_dir, cfg)
    return ws.absorption().join(ws.steps(), "state")


def run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cfg: FunnelConfig | None = None,
    inputs: list[str] | None = None,
    **sources: DataFrame,
) -> Workspace:
    """Run all steps into ``out_dir`` and return the workspace whose tables read the written outputs.

    Every step runs from the raw inputs, journeys included: a shared journeys
    build is not reused here. ``sources`` (``events_source``, ``properties_source``)
    replace the raw tables of ``data_dir``; ``inputs`` are the files that they read.
    A folder takes the results of one set of input files and parameters only.
    """
    ws = Workspace(spark, data_dir, cfg, out_dir=out_dir, share_journeys=False, **sources)
    if out_dir:
        paths = inputs or [tables.table_path(data_dir, n) for n in Workspace.JOURNEY_INPUTS]
        made_from = f"{storage.input_version(spark, paths)} {ws.cfg!r}"
        sinks.claim_folder(spark, out_dir, hashlib.sha1(made_from.encode()).hexdigest())
    # each written table replaces the lazily built one, so later steps read it
    ws.__dict__["item_category"] = sinks.materialize_parquet(ws.item_category, ws.path("item_category"))
    ws.__dict__["enriched"] = sinks.materialize_parquet(ws.enriched, ws.path("enriched_events"))
    j = ws.journeys  # written once, failing on invariant violations
    inv = quality.enforce_invariants(quality.journey_invariants(j))
    sinks.materialize_parquet(inv, ws.path("reports/journey_invariants"))
    _report(ws.prep_summary(), ws.path("reports/prep_summary.json"))
    counts = sinks.materialize_parquet(ws.counts, ws.path("transition_counts"))
    ws.__dict__["counts"] = counts
    matrix = sinks.materialize_parquet(ws.matrix, ws.path("transition_matrix"))
    ws.__dict__["matrix"] = matrix
    val = markov.validate_matrices(matrix, (), ws.cfg.absorbing, ws.solution).withColumn(
        "absorbing_states", F.array(*[F.lit(a) for a in ws.cfg.absorbing])
    )
    _report(val, ws.path("reports/validation_report.json"))
    _report(ws.meta(), ws.path("reports/markov_model_meta.json"))
    sinks.materialize_parquet(ws.user_metrics, ws.path("user_metrics"))
    export.write_reports(ws, ws.path("reports"))
    return ws


def _report(df: DataFrame, path: str) -> None:
    if not sinks._has_success(df.sparkSession, path):
        sinks.write_json_report(df, path)


def end_to_end_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All preparation and modelling steps with default parameters; returns the global report.

    Writes the item dimension, enriched events, journeys, counts, matrix,
    preparation summary, validation and model reports, and the global,
    segment and item CSV reports.
    """
    if out_dir is None:
        ws = run(spark, data_dir)
        return ws.absorption().join(ws.steps(), "state")

    def build() -> DataFrame:
        ws = run(spark, data_dir, out_dir)
        return ws.absorption().join(ws.steps(), "state")

    return sinks.written_once(spark, f"{out_dir}/results", build)


def run_from_csv(spark: SparkSession, events: list[str], properties: list[str], out_dir: str | None = None) -> DataFrame:
    """All steps on CSV exports of the events and of the property log.

    Returns the absorption results together: ``segmentation, member, state,
    purchase_prob, drop_prob`` for the global chain, every segment and the top items.
    """
    files = [sorted(f for same in tables.csv_headers(spark, paths).values() for f in same) for paths in (events, properties)]
    ws = run(
        spark,
        "",
        out_dir,
        inputs=[*files[0], *files[1]],
        events_source=tables.read_events_csv(spark, events),
        properties_source=tables.read_item_properties_csv(spark, properties),
    )
    columns = ["segmentation", "member", "state", "purchase_prob", "drop_prob"]
    one = ws.absorption().withColumns({"segmentation": F.lit("global"), "member": F.lit("all")})
    segment = markov.absorption_probabilities(ws.seg_solution, SEG_KEYS).withColumnRenamed("segment", "member")
    item = ws.top_item_metrics.withColumnRenamed("itemid", "member").withColumns(
        {"segmentation": F.lit("item"), "state": F.lit("START")}
    )
    return one.select(columns).union(segment.select(columns)).union(item.select(columns))

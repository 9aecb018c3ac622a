"""Every modelling step on a journeys file of an earlier run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchain.config import DROP, PURCHASE, FunnelConfig
from funnelchain.operators import markov, segments
from funnelchain.plans import export
from funnelchain.plans.workspace import SEG_KEYS, Workspace
from funnelchain.sources import sinks

log = logging.getLogger(__name__)
SESSION = segments.SESSION
CHAIN = [*SEG_KEYS, "chain"]
FULL = "all"


def chain_cells(ws: Workspace) -> DataFrame:
    """Edge counts of three chains for all sessions together and for each segment.

    ``chain`` is ``all`` for all edges, and PURCHASE or DROP for those of sessions
    with or without a purchase; ``absorbing`` lists the chain's absorbing states.
    """
    flags = ws.rollup.select(*SESSION, F.col("has_purchase").alias("has_purchase_in_session"))
    edges = ws.journeys.drop("has_purchase_in_session").join(flags, SESSION)
    cells = ws.stage(segments.segment_cells(edges, ws.labels))
    # every session is in one segment by purchase rate, so these segments add up to all edges
    every = cells.where("segmentation = 'purchase_rate'").withColumns({"segmentation": F.lit("global"), "segment": F.lit("all")})
    outcome = F.when(F.col("has_purchase_in_session"), PURCHASE).otherwise(DROP)
    chain = lambda name, *absorbing: F.struct(name.alias("chain"), F.array(*absorbing).alias("absorbing"))
    both = F.inline(F.array(chain(F.lit(FULL), F.lit(PURCHASE), F.lit(DROP)), chain(outcome, outcome)))
    return (
        cells.union(every)
        .select(*SEG_KEYS, both, "from_state", "to_state", "count", "delta_sum", "delta_count")
        .groupBy(*CHAIN, "absorbing", "from_state", "to_state")
        .agg(*(F.sum(c).alias(c) for c in ("count", "delta_sum", "delta_count")))
    )


def model_stored_journeys(
    spark: SparkSession, journeys: DataFrame, out_dir: str | None = None, cfg: FunnelConfig | None = None
) -> DataFrame:
    """Fit and solve all chains of stored journeys; write their tables and reports; return the results.

    One row per segmentation, segment (``global`` and ``all`` for all sessions) and
    transient state. A chain with a state from which no absorbing state can be reached
    leaves its columns null for the whole segment. It is logged and listed in the
    table ``unsolved_chains``, and the run goes on. ``journeys`` comes from
    ``tables.read_stored_journeys`` or ``tables.read_journeys_csv``.
    """
    ws = Workspace(spark, "", cfg, out_dir=out_dir, journeys_source=journeys)
    ws.purchase_flag = "column"
    cells = ws.stage(chain_cells(ws))
    matrix = ws.stage(markov.transition_matrix(cells, CHAIN, absorbing_col="absorbing", dead_ends=True))
    solution = ws.stage(markov.solve_chains(matrix, CHAIN, absorbing_col="absorbing"))
    unsolved = sinks.materialize_parquet(markov.unsolved_chains(solution, CHAIN), ws.path("unsolved_chains"), reuse=False)
    for row in unsolved.collect():  # three for each segment at most
        log.warning("no solution for chain %s of segment %s (%s)", row.chain, row.segment, row.segmentation)
    states = solution.where("state is not null").select(*CHAIN, "state")
    # written first, as the checks of the values below may otherwise run before the unsolved chains are out
    solved = ws.stage(solution.join(unsolved, CHAIN, "left_anti").where("state is not null"))
    times = markov.expected_time(solved, markov.holding_times_from_counts(cells, CHAIN), CHAIN)
    values = states.join(solved.select(*CHAIN, "state", "absorption", "expected_steps"), [*CHAIN, "state"], "left").join(
        times, [*CHAIN, "state"], "left"
    )
    of = lambda chain, value: F.max(F.when(F.col("chain") == chain, value))
    probability = lambda outcome: of(FULL, F.try_element_at("absorption", F.lit(outcome))).alias(f"{outcome.lower()}_prob")
    by_outcome = lambda value: [of(o, F.col(value)).alias(f"{value}_{o.lower()}") for o in (PURCHASE, DROP)]
    results = ws.stage(
        values.groupBy(*SEG_KEYS, "state").agg(
            probability(PURCHASE),
            probability(DROP),
            *by_outcome("expected_steps"),
            *by_outcome("expected_time_seconds"),
            of(FULL, F.col("expected_steps")).alias("expected_steps"),
        )
    )
    write_model(ws, cells, matrix, solution, results)
    return results.drop("expected_steps")


def write_model(ws: Workspace, cells: DataFrame, matrix: DataFrame, solution: DataFrame, results: DataFrame) -> None:
    """Counts, matrices, validation report, model states, and the global, segment and item reports."""
    full = lambda table: table.where(F.col("chain") == FULL).drop("chain")
    folder = ws.path("reports")
    sinks.write_parquet(full(cells).drop("absorbing"), ws.path("transition_counts"))
    sinks.write_parquet(full(matrix).drop("absorbing"), ws.path("transition_matrix"))
    report = markov.validate_matrices(full(matrix), SEG_KEYS, ws.cfg.absorbing, full(solution))
    sinks.write_json_report(report, f"{folder}/validation_report.json")
    labels = markov.chain_labels(full(matrix), SEG_KEYS).groupBy(*SEG_KEYS)
    absorbs = F.col("state").isin(*ws.cfg.absorbing)
    kind = lambda keep, name: F.array_sort(F.collect_list(F.when(keep, F.col("state")))).alias(name)
    sinks.write_json_report(labels.agg(kind(~absorbs, "transient"), kind(absorbs, "absorbing")), f"{folder}/markov_model_meta.json")
    tables = {
        export.ABSORPTION: ["purchase_prob", "drop_prob"],
        export.STEPS: ["expected_steps_purchase", "expected_steps_drop"],
        export.TIME: ["expected_time_seconds_purchase", "expected_time_seconds_drop"],
    }
    one = results.where("segmentation = 'global'")
    export.write_global_report(one.select("state", *tables[export.ABSORPTION]), export.ABSORPTION, folder)
    export.write_global_report(one.select("state", "expected_steps"), export.STEPS, folder)
    for name, columns in tables.items():
        export.write_segment_reports(results.select(*SEG_KEYS, "state", *columns), name, folder)
    export.write_item_reports(ws, folder)

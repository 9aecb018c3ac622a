"""Lazily built tables of one analysis run over a data folder.

A Workspace names each intermediate table once (item dimension, enriched
events, journeys, counts, chains, segments, items) so that jobs compose
them without repeating code. Journeys are written once to the run folder
under the shared checkpoint location and read back: downstream jobs reuse
them several times, and the written table cuts a long lineage so a lost
executor never forces sessionization to be recomputed.

Journeys are also a shared table: they are stored under a folder keyed by a
fingerprint of the application, the input files and the parameters, and later
jobs of the same application over the same inputs and parameters read that
build instead of sessionizing the raw events again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchain.config import FunnelConfig
from funnelchain.operators import cleaning, items, markov, quality, segments, sessions
from funnelchain.sources import sinks, storage, tables

SEG_KEYS = segments.SEG_KEYS


class Workspace:
    """Tables derived from the raw inputs in ``data_dir`` with parameters ``cfg``.

    ``out_dir`` is where written tables go; by default a new folder under the
    session's shared checkpoint location. ``journeys_source`` replaces the
    journeys built from raw events by a given DataFrame (a stored file);
    ``events_source`` and ``properties_source`` replace the raw tables.
    With ``share_journeys`` (the default unless ``out_dir`` is given) a
    completed journeys build of the same inputs and parameters is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cfg: FunnelConfig | None = None,
        out_dir: str | None = None,
        journeys_source: DataFrame | None = None,
        materialize: bool = True,
        share_journeys: bool | None = None,
        events_source: DataFrame | None = None,
        properties_source: DataFrame | None = None,
    ):
        if events_source is not None:
            self.raw_events, self.properties, share_journeys = events_source, properties_source, False
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg or FunnelConfig()
        self._out_dir = out_dir
        self._journeys_source = journeys_source
        self.materialize = materialize
        self.share_journeys = out_dir is None if share_journeys is None else share_journeys
        self._staged_paths: list[str] = []

    def stage(self, df: DataFrame) -> DataFrame:
        """Keep an intermediate table that a plan reads several times.

        It is written once as Parquet in the run folder and read back, so the
        plan above it runs once and a lost executor re-reads the written files
        instead of recomputing them.
        """
        self._staged_paths.append(self.path(f"_staged/{len(self._staged_paths) + 1}"))
        return sinks.materialize_parquet(df, self._staged_paths[-1], reuse=False)

    def drop_staged(self) -> None:
        """Delete the tables staged so far, once nothing reads them any more."""
        sinks.remove_folders(self.spark, self._staged_paths)

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or storage.new_run_dir(self.spark, "run")

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    # ---- inputs and cleaning -------------------------------------------------
    @cached_property
    def raw_events(self) -> DataFrame:
        return tables.read_web_events(self.spark, self.data_dir)

    @cached_property
    def properties(self) -> DataFrame:
        return tables.read_item_properties(self.spark, self.data_dir)

    @cached_property
    def observations(self) -> DataFrame:
        return cleaning.category_observations(self.properties, self.cfg)

    @cached_property
    def item_category(self) -> DataFrame:
        return cleaning.latest_item_category(self.observations)

    @cached_property
    def normalized(self) -> DataFrame:
        return cleaning.normalize_events(self.raw_events)

    @cached_property
    def enriched(self) -> DataFrame:
        return cleaning.enrich_events(self.normalized, self.item_category)

    @cached_property
    def uncategorized(self) -> DataFrame:
        """Clean events for results that need no category: the item dimension is not read."""
        return cleaning.event_time_features(self.normalized).withColumn("categoryid", F.lit(None).cast("bigint"))

    # ---- journeys ------------------------------------------------------------
    @cached_property
    def busy_visitors(self) -> DataFrame:
        # read by each part of the journeys build
        return self.stage(sessions.busy_visitors(self.normalized, self.cfg))

    @cached_property
    def journeys(self) -> DataFrame:
        if self._journeys_source is not None:
            return self._journeys_source
        if not self.materialize:
            return sessions.journeys(self.enriched, self.cfg, stage=self.stage, busy=self.busy_visitors)
        mark = len(self._staged_paths)
        if self.share_journeys:
            out = sinks.shared_build(self.spark, self.journeys_dir, self._build_journeys)
        else:
            out = sinks.written_once(self.spark, self.path("journeys"), self._build_journeys)
        # the build's intermediates are read by nothing once journeys are written
        sinks.remove_folders(self.spark, self._staged_paths[mark:])
        return out

    def _build_journeys(self) -> DataFrame:
        return sessions.journeys(self.enriched, self.cfg, stage=self.stage, busy=self.busy_visitors)

    JOURNEY_INPUTS = ("web_events", *tables.PROPERTY_FILES)

    @property
    def journeys_dir(self) -> str:
        """Folder of the journeys that this application built from these input files and parameters.

        Other applications may run other code, so their builds are never read.
        """
        paths = [tables.table_path(self.data_dir, n) for n in self.JOURNEY_INPUTS]
        version = storage.input_version(self.spark, paths)
        application = self.spark.sparkContext.applicationId
        return storage.shared_table_dir(self.spark, "journeys", application, version, repr(self.cfg))

    # ---- global chain ----------------------------------------------------------
    @cached_property
    def counts(self) -> DataFrame:
        # a few cells, read by the matrix, the holding times and the labels
        return self.stage(markov.transition_counts(self.journeys))

    @cached_property
    def matrix(self) -> DataFrame:
        return markov.assert_stochastic(markov.transition_matrix(self.counts, (), self.cfg.absorbing))

    @cached_property
    def solution(self) -> DataFrame:
        # read by several reports; the grouped solve runs once
        return self.stage(markov.solve_chains(self.matrix, (), self.cfg.absorbing))

    @cached_property
    def holding(self) -> DataFrame:
        return markov.holding_times_from_counts(self.counts)

    def absorption(self) -> DataFrame:
        return markov.absorption_probabilities(self.solution)

    def steps(self) -> DataFrame:
        return markov.expected_steps(self.solution)

    # ---- sessions and segments -------------------------------------------------
    purchase_flag = "edges"
    row_level_repeat = True

    @cached_property
    def rollup(self) -> DataFrame:
        # read by the visitor metrics, the top categories and the labels
        return self.stage(segments.session_rollup(self.journeys, self.purchase_flag))

    @cached_property
    def user_metrics(self) -> DataFrame:
        return segments.user_metrics(self.rollup, self.cfg)

    @cached_property
    def top_categories(self) -> DataFrame:
        return segments.top_categories(self.rollup, self.cfg)

    @cached_property
    def labels(self) -> DataFrame:
        return segments.session_labels(self.rollup, self.user_metrics, self.top_categories)

    @cached_property
    def seg_cells(self) -> DataFrame:
        # edges reduced to cells per segment: small, read by every segment chain
        return self.stage(segments.segment_cells(self.journeys, self.labels, self.row_level_repeat))

    @cached_property
    def seg_matrix(self) -> DataFrame:
        return segments.segment_matrices(self.seg_cells, self.cfg.absorbing)

    @cached_property
    def seg_solution(self) -> DataFrame:
        return self.stage(markov.solve_chains(self.seg_matrix, SEG_KEYS, self.cfg.absorbing))

    @cached_property
    def seg_outcomes(self) -> DataFrame:
        return segments.outcome_time_and_steps(
            segments.outcome_cells(self.seg_cells, SEG_KEYS), SEG_KEYS, stage=self.stage
        )

    # ---- items -------------------------------------------------------------------
    @cached_property
    def bridge(self) -> DataFrame:
        return items.item_sessions(self.journeys)

    def supported(self, min_sessions: int | None = None) -> DataFrame:
        m = self.cfg.min_item_sessions if min_sessions is None else min_sessions
        return items.supported_items(self.bridge, m)

    def item_metrics(self, min_sessions: int | None = None, purchase_flag: str = "edges") -> DataFrame:
        return items.item_start_metrics(
            self.bridge, self.supported(min_sessions), items.session_outcomes(self.journeys, purchase_flag)
        )

    def ranked_items(self, min_sessions: int | None = None, purchase_flag: str = "edges") -> DataFrame:
        return items.top_items(self.item_metrics(min_sessions, purchase_flag), self.cfg.top_items)

    def item_outcomes(self, min_sessions: int | None = None) -> DataFrame:
        return items.item_outcome_start_metrics(self.journeys, self.bridge, self.supported(min_sessions), stage=self.stage)

    @cached_property
    def top_item_metrics(self) -> DataFrame:
        """Metrics of the items in either ranking (at most two lists long)."""
        metrics = self.stage(self.item_metrics())
        top = items.top_item_set(items.top_items(metrics, self.cfg.top_items))
        return self.stage(metrics.join(F.broadcast(top), "itemid", "left_semi"))

    @cached_property
    def top_item_outcomes(self) -> DataFrame:
        """Steps and seconds of the top items only."""
        top = F.broadcast(self.top_item_metrics)
        outcomes = items.item_outcome_start_metrics(self.journeys, self.bridge, top, stage=self.stage)
        return self.stage(outcomes.withColumn("state", F.lit("START")))

    # ---- reports -----------------------------------------------------------------
    def prep_summary(self) -> DataFrame:
        return quality.prep_summary(self.journeys, self.item_category)

    def meta(self) -> DataFrame:
        return markov.chain_meta(self.matrix, (), self.cfg.absorbing)

    def global_outcomes(self) -> DataFrame:
        """Steps and seconds per outcome-only global chain."""
        cells = markov.transition_counts(self.journeys, ["has_purchase_in_session"])
        oc = segments.outcome_cells(cells, [])
        return segments.outcome_time_and_steps(oc, [], stage=self.stage)

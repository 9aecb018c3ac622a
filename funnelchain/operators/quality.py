"""Data-quality checks of journeys tables and the preparation summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.config import DROP, JOURNEY_COLUMNS, PURCHASE, START

SESSION = ["visitorid", "session_id"]
ABSORBING = (PURCHASE, DROP)


def journey_invariants(journeys: DataFrame) -> DataFrame:
    """One row: edges leaving an absorbing state, and negative or missing deltas."""
    leaves = F.col("from_state").isin(*ABSORBING) & (F.col("to_state") != F.col("from_state"))
    bad = F.col("delta_seconds").isNull() | (F.col("delta_seconds") < 0)
    return journeys.agg(
        F.count_if(leaves).cast("bigint").alias("absorbing_exit_edges"),
        F.count_if(bad).cast("bigint").alias("bad_deltas"),
    )


def enforce_invariants(report: DataFrame) -> DataFrame:
    """Pass the invariant report through, failing the job when a count is not 0."""
    bad = (F.col("absorbing_exit_edges") != 0) | (F.col("bad_deltas") != 0)
    return report.withColumn(
        "bad_deltas",
        F.when(
            bad,
            F.raise_error(
                F.concat(
                    F.lit("journey invariants violated: "),
                    F.col("absorbing_exit_edges").cast("string"),
                    F.lit(" absorbing exits, "),
                    F.col("bad_deltas").cast("string"),
                    F.lit(" bad deltas"),
                )
            ),
        ).otherwise(F.col("bad_deltas")),
    )


def _edge_order(journeys: DataFrame):
    """Order of a session's edges: step when present, else times with START first and absorbing last."""
    if "step" in journeys.columns:
        return F.col("step")
    return F.struct(
        F.col("from_ts"),
        F.col("to_ts"),
        (F.col("from_state") != START).alias("not_start"),
        F.col("to_state").isin(*ABSORBING).alias("into_absorbing"),
    )


def session_ends(journeys: DataFrame, purchase_flag=None) -> DataFrame:
    """Per session: state left by its first edge, state entered by its last, and its purchase flag."""
    order = _edge_order(journeys)
    flag = purchase_flag if purchase_flag is not None else F.max("has_purchase_in_session")
    return journeys.groupBy(*SESSION).agg(
        F.min_by("from_state", order).alias("first_from"),
        F.max_by("to_state", order).alias("last_to"),
        F.coalesce(flag, F.lit(False)).alias("flagged"),
    )


def _structure_checks(journeys: DataFrame) -> DataFrame:
    ends = session_ends(journeys)
    terminal = F.when(F.col("flagged"), F.col("last_to") == PURCHASE).otherwise(F.col("last_to") == DROP)
    return ends.agg(
        F.coalesce(F.bool_and(F.col("first_from") == START), F.lit(True)).alias("first_transition_starts_ok"),
        F.coalesce(F.bool_and(F.coalesce(terminal, F.lit(False))), F.lit(True)).alias(
            "purchase_session_terminal_ok"
        ),
    )


def columns_present(df: DataFrame) -> list[str]:
    """The journey column names present in df, in the documented order (schema only)."""
    return [c for c in JOURNEY_COLUMNS if c in df.columns]


def journey_qc(journeys: DataFrame) -> DataFrame:
    """Four structural checks as booleans (one row)."""
    cols_ok = len(columns_present(journeys)) == len(JOURNEY_COLUMNS)
    deltas = journeys.agg(
        F.coalesce(F.bool_and(F.col("delta_seconds") >= 0), F.lit(True)).alias("non_negative_deltas_ok")
    )
    return (
        deltas.withColumn("_one", F.lit(1))
        .join(_structure_checks(journeys).withColumn("_one", F.lit(1)), "_one")
        .select(
            F.lit(cols_ok).alias("columns_ok"),
            "non_negative_deltas_ok",
            "first_transition_starts_ok",
            "purchase_session_terminal_ok",
        )
    )


def stored_journeys_qc(journeys: DataFrame) -> DataFrame:
    """Structural problems of a stored journeys file, counted without stopping (one row)."""
    leaves = F.col("from_state").isin(*ABSORBING) & (F.col("to_state") != F.col("from_state"))
    counts = journeys.agg(
        F.count_if(leaves).cast("bigint").alias("absorbing_exit_edges"),
        F.count_if(F.col("delta_seconds") < 0).cast("bigint").alias("negative_deltas"),
        F.count_if(F.col("delta_seconds").isNull()).cast("bigint").alias("null_deltas"),
    )
    return (
        counts.withColumn("_one", F.lit(1))
        .join(_structure_checks(journeys).withColumn("_one", F.lit(1)), "_one")
        .select(
            "absorbing_exit_edges",
            "negative_deltas",
            "null_deltas",
            "first_transition_starts_ok",
            "purchase_session_terminal_ok",
            ((F.col("negative_deltas") == 0) & (F.col("null_deltas") == 0)).alias("non_negative_deltas_ok"),
        )
    )


def prep_summary(journeys: DataFrame, item_category: DataFrame) -> DataFrame:
    """Size summary and quality checks of journeys and the item dimension (one row)."""
    present = columns_present(journeys)
    sessions = journeys.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.max("has_purchase_in_session"), F.lit(False)).alias("hp"),
    )
    sizes = sessions.agg(
        F.sum("edges").cast("bigint").alias("transitions_rows"),
        F.count_distinct("visitorid").cast("bigint").alias("unique_visitors"),
        F.count(F.lit(1)).cast("bigint").alias("unique_sessions"),
        (F.avg(F.col("hp").cast("double")) * 100.0).alias("has_purchase_sessions_pct"),
    )
    mapping = item_category.agg(F.count(F.lit(1)).cast("bigint").alias("mapping_rows"))
    qc = journey_qc(journeys)
    one = F.lit(1)
    return (
        sizes.withColumn("_one", one)
        .join(mapping.withColumn("_one", one), "_one")
        .join(qc.withColumn("_one", one), "_one")
        .select(
            F.coalesce("transitions_rows", F.lit(0).cast("bigint")).alias("transitions_rows"),
            "unique_visitors",
            "unique_sessions",
            "has_purchase_sessions_pct",
            "mapping_rows",
            F.array(*[F.lit(c) for c in present]).alias("columns_present"),
            "columns_ok",
            "non_negative_deltas_ok",
            "first_transition_starts_ok",
            "purchase_session_terminal_ok",
        )
    )

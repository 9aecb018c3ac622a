"""Cleaning of raw inputs: the item dimension, event normalisation and enrichment.

All operators are narrow projections and filters except the item dimension
(one aggregation with map-side partial merge) and the enrichment join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.config import PURCHASE, FunnelConfig
from funnelchain.functions.expressions import event_state, whole_number

DEFAULT = FunnelConfig()


def _is_category_row(cfg: FunnelConfig):
    # lower-cased but not trimmed: 'CategoryId' counts, 'categoryid ' does not
    return F.lower(F.col("property")) == F.lit(cfg.property_key)


def category_observations(props: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Every usable category assignment of the property log, one row per input row.

    Rows with any null, other properties or a value that is not a whole number
    are dropped; repeated rows stay.
    """
    return (
        props.where(
            F.col("timestamp").isNotNull()
            & F.col("itemid").isNotNull()
            & F.col("property").isNotNull()
            & F.col("value").isNotNull()
            & _is_category_row(cfg)
        )
        .select("itemid", "timestamp", whole_number("value").alias("categoryid"))
        .where(F.col("categoryid").isNotNull())
    )


def rejected_properties(props: DataFrame, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Category rows of the property log that cannot be used, with the reason."""
    reason = (
        F.when(
            F.col("timestamp").isNull() | F.col("itemid").isNull() | F.col("value").isNull(),
            F.lit("missing_field"),
        ).when(whole_number("value").isNull(), F.lit("bad_value"))
    )
    return (
        props.where(F.col("property").isNotNull() & _is_category_row(cfg))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("timestamp", "itemid", "property", "value", "reason")
    )


def latest_item_category(observations: DataFrame) -> DataFrame:
    """Newest category per item; on equal timestamps the larger category wins.

    One aggregation keyed by item: partial maxima are merged map-side, so a
    popular item never gathers its rows in one task.
    """
    latest = observations.groupBy("itemid").agg(F.max(F.struct("timestamp", "categoryid")).alias("m"))
    return latest.select(
        "itemid",
        F.col("m.timestamp").alias("timestamp"),
        F.col("m.categoryid").alias("categoryid"),
    )


def merge_item_category(stored: DataFrame, new_observations: DataFrame) -> DataFrame:
    """Fold newly observed categories into a stored item dimension.

    The stored rows are themselves (timestamp, category) maxima, so the merge
    is the same arg-max over the union and equals a rebuild from all inputs.
    """
    return latest_item_category(
        stored.select("itemid", "timestamp", "categoryid").unionByName(
            new_observations.select("itemid", "timestamp", "categoryid")
        )
    )


def _required_present():
    return (
        F.col("timestamp").isNotNull()
        & F.col("visitorid").isNotNull()
        & F.col("event").isNotNull()
        & F.col("itemid").isNotNull()
    )


def normalize_events(raw: DataFrame, keep=()) -> DataFrame:
    """Valid funnel events with consistent purchase ids.

    Requires timestamp, visitor, event and item; maps the lower-cased event
    word to VIEW / ADD_TO_CART / PURCHASE and drops other words; clears the
    transaction id on non-purchases and drops purchases without one. Columns
    named in ``keep`` (such as a watermarked event time) are carried along.
    """
    state = event_state("event")
    return (
        raw.where(_required_present())
        .withColumn("event_norm", state)
        .where(F.col("event_norm").isNotNull())
        .withColumn(
            "transactionid",
            F.when(F.col("event_norm") == PURCHASE, F.col("transactionid")),
        )
        .where((F.col("event_norm") != PURCHASE) | F.col("transactionid").isNotNull())
        .select("timestamp", "visitorid", "event", "itemid", "transactionid", "event_norm", *keep)
    )


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw events that cleaning removes, each with the first reason that applies."""
    state = event_state("event")
    reason = (
        F.when(~_required_present(), F.lit("missing_field"))
        .when(state.isNull(), F.lit("unknown_event"))
        .when((state == PURCHASE) & F.col("transactionid").isNull(), F.lit("purchase_without_id"))
    )
    return (
        raw.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("timestamp", "visitorid", "event", "itemid", "transactionid", "reason")
    )


_DAY_MS = 86_400_000


def event_time_features(events: DataFrame) -> DataFrame:
    """UTC time features of epoch milliseconds, independent of the session time zone.

    ts is the instant; date is its UTC day (yyyy-MM-dd); hour 0-23; dow 0 for
    Monday to 6 for Sunday.
    """
    ms = F.col("timestamp")
    day = F.floor(ms / F.lit(_DAY_MS))
    return (
        events.withColumn("ts", F.timestamp_millis(ms))
        .withColumn("date", F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"))
        .withColumn("hour", F.floor(F.pmod(ms, F.lit(_DAY_MS)) / F.lit(3_600_000)).cast("smallint"))
        # 1970-01-01 was a Thursday (3 when Monday is 0)
        .withColumn("dow", F.pmod(day + F.lit(3), F.lit(7)).cast("tinyint"))
    )


ENRICHED_COLUMNS = (
    "timestamp",
    "visitorid",
    "event",
    "itemid",
    "transactionid",
    "event_norm",
    "ts",
    "date",
    "hour",
    "dow",
    "categoryid",
    "has_category",
)


def enrich_events(events: DataFrame, item_category: DataFrame) -> DataFrame:
    """Attach the item's latest category (a left join; unmatched events stay).

    The dimension grows with the item catalogue, so no broadcast is forced:
    the planner broadcasts it only when its measured size is under the
    broadcast threshold and otherwise sort-merges, with adaptive execution
    splitting partitions of very popular items.
    """
    dim = item_category.select("itemid", "categoryid")
    return (
        event_time_features(events)
        .join(dim, "itemid", "left")
        .withColumn("has_category", F.col("categoryid").isNotNull())
        .select(*ENRICHED_COLUMNS)
    )


def clean_and_enrich(raw: DataFrame, item_category: DataFrame) -> DataFrame:
    """normalize_events then enrich_events."""
    return enrich_events(normalize_events(raw), item_category)

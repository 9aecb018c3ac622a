"""Declared schemas of the input and output tables."""

from pyspark.sql import types as T

RAW_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("visitorid", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("transactionid", T.StringType()),
    ]
)

ITEM_PROPERTIES = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

ITEM_CATEGORY = T.StructType(
    [
        T.StructField("itemid", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("categoryid", T.LongType()),
    ]
)

# A journeys file as stored by an earlier run: times are text.
STORED_JOURNEYS = T.StructType(
    [
        T.StructField("visitorid", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("session_start_ts", T.StringType()),
        T.StructField("session_end_ts", T.StringType()),
        T.StructField("from_state", T.StringType()),
        T.StructField("to_state", T.StringType()),
        T.StructField("from_ts", T.StringType()),
        T.StructField("to_ts", T.StringType()),
        T.StructField("delta_seconds", T.DoubleType()),
        T.StructField("from_categoryid", T.LongType()),
        T.StructField("to_categoryid", T.LongType()),
        T.StructField("from_itemid", T.StringType()),
        T.StructField("to_itemid", T.StringType()),
        T.StructField("is_repeat", T.BooleanType()),
        T.StructField("dominant_session_categoryid", T.LongType()),
        T.StructField("event_count_in_session", T.IntegerType()),
        T.StructField("has_purchase_in_session", T.BooleanType()),
    ]
)

MATRIX_CELLS = T.StructType(
    [
        T.StructField("matrix_id", T.LongType()),
        T.StructField("from_state", T.StringType()),
        T.StructField("to_state", T.StringType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

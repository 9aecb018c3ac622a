"""Small hand-made inputs used by the tests (all made up for the tests)."""

from __future__ import annotations

from funnelchain.functions import schemas

BASE_MS = 1704067200000

# (seq, second, visitor, event, item, transaction id)
EDGE_CASE_LOG = [
    (1, 0, "1", "view", "10", None),
    (2, 20, "1", "view", "11", None),
    (3, 60, "1", "AddToCart", "11", None),
    (4, 180, "1", "transaction", "11", "t1"),
    (5, 200, "1", "view", "12", None),
    (6, 2001, "1", "view", "10", None),
    (7, 2031, "1", "transaction", "10", "t2"),
    (8, 9000, "1", "view", "12", None),
    (9, 9010, "1", "view", "10", None),
    (10, 0, "2", "view", "10", "stray"),
    (11, 1800, "2", "addtocart", "11", None),
    (12, 1890, "2", "view", "13", None),
    (13, 0, "3", "transaction", "10", "t3"),
    (14, 5000, "3", "addtocart", "12", None),
    (15, 5000, "3", "view", "12", None),
    (16, 0, "4", "transaction", "11", "t4"),
    (17, 10, "4", "view", "10", None),
    (18, 0, "5", "view", "10", None),
    (19, 5, "5", "transaction", "10", None),
    (20, 6, "5", "wishlist", "10", None),
    (21, 7, "5", "view", None, None),
    (22, 8, None, "view", "10", None),
]

# item -> category of the edge-case log; item 12 has none
EDGE_CASE_CATEGORIES = [("10", 1, 200), ("11", 1, 300), ("13", 1, 400)]


def edge_case_raw(spark):
    rows = [(BASE_MS + 1000 * sec, v, e, i, t) for _, sec, v, e, i, t in EDGE_CASE_LOG]
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def edge_case_dim(spark):
    return spark.createDataFrame(EDGE_CASE_CATEGORIES, schemas.ITEM_CATEGORY)


def two_session_edges(spark):
    """Visitor 1: START, VIEW, ADD_TO_CART, PURCHASE; visitor 2: START, VIEW, DROP."""
    rows = [
        ("1", 1, "START", "VIEW"),
        ("1", 1, "VIEW", "ADD_TO_CART"),
        ("1", 1, "ADD_TO_CART", "PURCHASE"),
        ("2", 1, "START", "VIEW"),
        ("2", 1, "VIEW", "DROP"),
    ]
    return spark.createDataFrame(rows, "visitorid string, session_id bigint, from_state string, to_state string")


def matrix(spark, cells, keyed=False):
    schema = "from_state string, to_state string, prob double"
    if keyed:
        schema = "matrix_id bigint, " + schema
    return spark.createDataFrame(cells, schema)


TWO_SESSION_MATRIX = [
    ("ADD_TO_CART", "PURCHASE", 1.0),
    ("DROP", "DROP", 1.0),
    ("PURCHASE", "PURCHASE", 1.0),
    ("START", "VIEW", 1.0),
    ("VIEW", "ADD_TO_CART", 0.5),
    ("VIEW", "DROP", 0.5),
]

"""Item dimension and property parsing."""

from funnelchain.functions import schemas
from funnelchain.operators import cleaning


def _props(spark, rows):
    return spark.createDataFrame(rows, schemas.ITEM_PROPERTIES)


def test_latest_valid_category(spark):
    p = _props(
        spark,
        [(1, "7", "categoryid", "100"), (2, "7", "CategoryId", "200"), (3, "7", "categoryid", "abc"),
         (4, "7", "available", "1"), (5, "7", "categoryid ", "999")],
    )
    d = cleaning.latest_item_category(cleaning.category_observations(p)).collect()
    assert [(r.itemid, r.timestamp, r.categoryid) for r in d] == [("7", 2, 200)]


def test_equal_timestamps_take_larger_category(spark):
    p = _props(spark, [(5, "8", "categoryid", "301"), (5, "8", "categoryid", "300"), (5, "8", "categoryid", "301")])
    assert cleaning.latest_item_category(cleaning.category_observations(p)).collect()[0].categoryid == 301


def test_whole_number_parsing(spark):
    values = ["12", "12.0", " 12", "1e3", "12.5", "abc", "NA", "", "n5120.000", None]
    p = _props(spark, [(1, str(i), "categoryid", v) for i, v in enumerate(values)])
    got = {r.itemid: r.categoryid for r in cleaning.category_observations(p).collect()}
    assert got == {"0": 12, "1": 12, "2": 12, "3": 1000}
    rej = {r.itemid: r.reason for r in cleaning.rejected_properties(p).collect()}
    assert rej == {"4": "bad_value", "5": "bad_value", "6": "bad_value", "7": "bad_value", "8": "bad_value",
                   "9": "missing_field"}


def test_merge_equals_rebuild(spark):
    a = _props(spark, [(1, "1", "categoryid", "10"), (3, "2", "categoryid", "20")])
    b = _props(spark, [(2, "1", "categoryid", "11"), (1, "2", "categoryid", "21"), (4, "3", "categoryid", "30")])
    stored = cleaning.latest_item_category(cleaning.category_observations(a))
    merged = cleaning.merge_item_category(stored, cleaning.category_observations(b))
    full = cleaning.latest_item_category(cleaning.category_observations(a.unionByName(b)))
    assert sorted(merged.collect()) == sorted(full.collect())

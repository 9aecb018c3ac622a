"""CSV exports: columns by name in every file, and folders that hold one set of results."""

import gzip

import pytest

from funnelchain.plans import pipeline
from funnelchain.sources import sinks, tables


def test_columns_are_found_by_name_in_every_file(spark, tmp_path):
    """Exports made up for the test, each with its own layout."""
    (tmp_path / "a.csv").write_text("timestamp,itemid,property,value\n1,11,categoryid,200\n2,12,NA,\n")
    (tmp_path / "b.csv").write_text('value,extra.one,Value,itemid,timestamp,property\n" 3,""x""\n",?,no,13,3,888\n')
    with gzip.open(tmp_path / "c.csv.gz", "wt") as file:
        file.write("itemid,timestamp\n14,4\n")
    (tmp_path / "empty.csv").write_text("")
    found = tables.read_item_properties_csv(spark, [str(tmp_path)]).orderBy("timestamp")
    assert [tuple(r) for r in found.select("timestamp", "itemid", "property", "value").collect()] == [
        (1, "11", "categoryid", "200"),
        (2, "12", "NA", None),
        (3, "13", "888", ' 3,"x"\n'),
        (4, "14", None, None),
    ]


def test_files_without_line_breaks_in_fields_are_read_in_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("itemid,timestamp\n" + "".join(f'"{i}",{i}\n' for i in range(20_000)))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = tables.read_item_properties_csv(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 2 and found.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_a_used_folder_refuses_other_files(spark, tmp_path):
    (tmp_path / "events.csv").write_text("timestamp,visitorid,event,itemid,transactionid\n")
    (tmp_path / "items.csv").write_text("timestamp,itemid,property,value\n")
    out = str(tmp_path / "out")
    sinks.claim_folder(spark, out, "results of other files")
    with pytest.raises(ValueError, match="other inputs"):
        pipeline.run_from_csv(spark, [f"{tmp_path}/events.csv"], [f"{tmp_path}/items.csv"], out)


def test_quoted_labels_of_wide_matrices(spark):
    text = 'state,"A, or ""B""",DROP\n"A, or ""B""",0.25,0.75\nDROP,0,1\n'
    cells = sinks.cells_from_wide_text(spark.createDataFrame([(1, text)], "matrix_id long, csv string")).collect()
    assert {(r.from_state, r.to_state): r.prob for r in cells} == {
        ('A, or "B"', 'A, or "B"'): 0.25,
        ('A, or "B"', "DROP"): 0.75,
        ("DROP", 'A, or "B"'): 0.0,
        ("DROP", "DROP"): 1.0,
    }

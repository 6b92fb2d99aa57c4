"""Sources and sinks: exports read back to the same rows, landed JSON reads
back with its nested schema, patches and appends keep their promises, and
record search and first-per-key behave on small odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import D
from results import data_dir, spark_rows
from partsledger.functions.search import first_per_key, search_records
from partsledger.sources.erp import load_tables
from partsledger.sources.feed import land_as_json, scan_order_feed
from partsledger.sources.sheets import PACKAGE_QTY_LAYOUT, VENDOR_PRICE_LAYOUT, scan_sheets
from partsledger.sources.versions import append_version, patch_version, read_version


def test_feed_json_round_trip(spark, scratch_dir):
    feed = load_tables(spark, data_dir("odd")).order_feed
    path = land_as_json(feed, os.path.join(scratch_dir, "landing"))
    back = scan_order_feed(spark, path, status=None, stores=None)
    assert spark_rows(back) == spark_rows(feed)
    awaiting = scan_order_feed(spark, path)
    assert awaiting.where(F.col("orderStatus") != "awaiting_shipment").count() == 0


def test_patches_and_appends_rewrite_only_the_files_concerned(spark, scratch_dir):
    schema = "id long, name string, qty int"
    first, second, third = (os.path.join(scratch_dir, name) for name in ("a b", "second", "third"))
    spark.range(1000).selectExpr("id", "'old' name", "0 qty").repartitionByRange(10, "id").write.parquet(first)
    table = read_version(spark, first, spark.read.parquet(first).schema)
    patch = spark.createDataFrame([(5, "new", None), (7, None, 9), (-1, "ghost", 1)], schema)
    patched = read_version(spark, patch_version(table, patch, ["id"], second), table.schema)
    assert len(set(patched.inputFiles()) & set(table.inputFiles())) == 9
    assert patched.count() == 1000
    assert sorted(map(tuple, patched.where("name = 'new' or qty > 0").collect())) == [(5, "new", 0), (7, "old", 9)]
    assert table.where("name = 'new'").count() == 0

    added = read_version(spark, append_version(patched, patch.limit(1), third), table.schema)
    assert set(patched.inputFiles()) < set(added.inputFiles()) and added.count() == 1001
    same = read_version(spark, patch_version(added, patch.limit(0), ["id"], third + "-same"), table.schema)
    assert sorted(same.inputFiles()) == sorted(added.inputFiles())


def test_scan_sheets_positions_blanks_and_bad_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "sheets")
    os.makedirs(folder)
    header = ",".join(n for n, _ in VENDOR_PRICE_LAYOUT) + ",row_no"
    # Made-up vendor sheet rows: one full row, one with blank cells and a bad price.
    rows = ["Acme Parts,KRV,12.5,Brake pad,1.5,10,4,2,3,6,12.34,19.99,Pad \"X\",C-1,0123,1",
            "Acme Parts,KRV,13,,, , , ,,,abc,,,,,2"]
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join([header] + rows) + "\n")
    got = {r["row_no"]: r for r in scan_sheets(spark, folder, VENDOR_PRICE_LAYOUT).collect()}
    assert got[1]["price"] == D("12.3400") and got[1]["lead_time"] == 3 and got[1]["part_number"] == "12.5"
    assert got[2]["name"] is None and got[2]["weight"] is None and got[2]["price"] is None


def test_sheet_cells_with_inch_marks_commas_and_line_breaks(spark, scratch_dir):
    import csv

    names = ['5" hose, black', "two\nlines", 'ends in a mark 3/4"', "plain"]
    path = os.path.join(scratch_dir, "sheet.csv")
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([["rule_name", "qty_multiple"], *([name, n] for n, name in enumerate(names))])
    rows = scan_sheets(spark, path, PACKAGE_QTY_LAYOUT).orderBy("row_no").collect()
    assert [(r.rule_name, r.qty_multiple) for r in rows] == [(name, n) for n, name in enumerate(names)]


def test_search_records_operators(spark):
    df = spark.createDataFrame(
        [(1, "Alpha", [5, 6], 3), (2, "beta", [], None), (3, None, None, 7)], "id long, name string, routes array<long>, n int")
    ids = lambda conds, **kw: [r["id"] for r in search_records(df, conds, ["id"], **kw).collect()]
    assert ids([("name", "ilike", "ALP")]) == [1]
    assert ids([("routes", "contains", 5)]) == [1]
    assert sorted(ids([("n", "=?", None)])) == [1, 2, 3]
    assert ids([("name", "=ilike", "b%")]) == [2]
    assert ids([("n", ">", 2)], order=["-n"], limit=1) == [3]
    with pytest.raises(ValueError):
        search_records(df, [], limit=1)


def test_first_per_key_orders_and_ties(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 5.0), ("b", 3, 1.0), ("b", 4, 1.0)],
                               "k string, id long, price double")
    got = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["price", "id"]).collect()}
    assert got == {"a": 2, "b": 3}
    got = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["-id"]).collect()}
    assert got == {"a": 2, "b": 4}


def test_rate_request_outbox_round_trip(spark, scratch_dir):
    import json

    from partsledger.plans.shipping import write_rate_requests

    outbox = os.path.join(scratch_dir, "rate_requests")
    requests = write_rate_requests(spark, data_dir("sf0.01"), outbox)
    docs = [json.loads(r["value"]) for r in spark.read.text(f"{outbox}/requests/*").collect()]
    assert len(docs) == requests.count() > 0
    write_rate_requests(spark, data_dir("sf0.01"), outbox)  # a second run adds none
    assert spark.read.text(f"{outbox}/requests/*").count() == len(docs)
    assert all(d["packageCode"] == "package" and d["weight"]["units"] == "pounds" for d in docs)
    assert {d["toCountry"] for d in docs} <= {"US", "CA"}

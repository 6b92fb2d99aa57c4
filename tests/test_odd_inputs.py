"""Small made-up inputs for cases that are rare in real tables."""

from __future__ import annotations

import os

from partsledger.operators import customers, intake
from partsledger.operators.validation import _bad_ids
from partsledger.sources.sheets import PACKAGE_QTY_LAYOUT, scan_sheets


def test_customers_linked_by_a_chain_of_150_contacts(spark):
    rows = [(i, f"a{i // 2}@x.example", f"555000{(i + 1) // 2:04d}") for i in range(150)]
    got = customers.duplicate_customers(spark.createDataFrame(rows, "id long, email string, phone string")).collect()
    assert {(r.partner_id, r.group_id, r.size) for r in got} == {(i, 0, 150) for i in range(150)}


def test_state_name_matches_past_its_64th_character(spark):
    name = "x" * 80 + "land"
    keys = intake.state_match_keys(spark.createDataFrame([(1, name, "XL", 233)],
                                                         "id long, name string, code string, country_id long"))
    assert keys.where("key = 'xland'").count() == 1


def test_each_missing_id_is_a_violation(spark):
    df = spark.createDataFrame([(None,), (None,), (3,), (3,), (4,)], "id long")
    assert sorted((r.row_id is None, r.row_id) for r in _bad_ids("t", df).where("row_id is not null").collect()) == [
        (False, 3)]
    assert _bad_ids("t", df).where("row_id is null").count() == 2


def test_sheet_rows_without_numbers_keep_their_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sheet.csv")
    with open(path, "w") as file:
        file.write("rule_name,qty_multiple\n" + "".join(f"r,{i}\n" for i in range(20)))
    rows = scan_sheets(spark, path, PACKAGE_QTY_LAYOUT).orderBy("row_no").collect()
    assert [r.qty_multiple for r in rows] == list(range(20)) and None not in {r.row_no for r in rows}

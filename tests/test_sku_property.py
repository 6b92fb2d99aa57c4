"""The SKU parser against a plain Python statement of the grammar, on random
SKUs built from versions, brands, part tokens, case tokens, suppliers and
digit tails, including empty and odd tokens."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from partsledger.functions.rules import SKU_VERSIONS
from partsledger.functions.skus import parse_skus


def parse(sku: str | None):
    """(version, brand, part, case_qty, supplier, product_ref, valid) by the grammar, consuming by position."""
    if sku is None:
        return (None,) * 6 + (False,)
    tokens = sku.split("-")
    version = None
    if tokens and tokens[0] in SKU_VERSIONS:
        version, tokens = tokens[0], tokens[1:]
    ref = None
    if tokens and tokens[-1].isdigit() and tokens[-1].isascii():
        ref, tokens = int(tokens[-1]), tokens[:-1]
    supplier = tokens[-1] if tokens else None
    tokens = tokens[:-1]
    case, case_ok = 1, True
    if tokens and len(tokens[-1]) <= 4 and tokens[-1][:1] in ("q", "Q"):
        digits = tokens[-1][1:]
        case_ok = digits.isdigit() and digits.isascii()
        case = int(digits) if case_ok else None
        tokens = tokens[:-1]
    width = 2 if "W-R-" in sku else 1
    brand = "-".join(tokens[:width]) if len(tokens) >= width else None
    part = "-".join(tokens[width:]) if len(tokens) > width else None
    valid = bool(brand) and bool(part) and case_ok
    if not valid:
        return (None,) * 6 + (False,)
    return (version, brand, part, case, supplier, ref, True)


token = st.one_of(st.sampled_from(["ACM", "W", "R", "12", "345", "Q6", "q12", "QX1", "Q", "WH", "TX", "", "A.1",
                                   "987", "PS4", "PS5", "PC2", "0"]),
                  st.text(alphabet="ABCqQ019", min_size=0, max_size=5))
skus = st.lists(token, min_size=1, max_size=7).map("-".join)


@settings(max_examples=6, deadline=None)
@given(batch=st.lists(skus, min_size=20, max_size=60))
def test_parser_matches_the_grammar(spark, batch):
    rows = [(s,) for s in batch] + [(None,)]
    got = {r["sku"]: tuple(r[f] for f in ("version", "brand", "part", "case_qty", "supplier", "product_ref", "valid"))
           for r in parse_skus(spark.createDataFrame(rows, "sku string")).collect()}
    for sku in set(batch) | {None}:
        assert got[sku] == parse(sku), sku

import math

import numpy as np
import pytest

from partsledger.llm import neighbours, quality, simhash


@pytest.mark.parametrize("crowd", [2, 256])
def test_links_connect_what_close_fingerprints_connect(spark, crowd):
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(-2**63, 2**63, 40)]
    for v in values[:20]:
        for _ in range(4):  # chains of neighbours one to three bits away
            for bit in rng.choice(64, rng.integers(1, 4), replace=False):
                v ^= 1 << int(bit) if bit < 63 else -1 << 63
            values.append(v)
    values = sorted({0, *values})
    root = {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                root[find(a)] = find(b)
    rows = simhash.materialize(spark.createDataFrame(list(enumerate(values)), "doc_id long, fp long"))
    distinct = rows.select("fp")
    parts = {r.node: r.component for r in simhash.connected_components(simhash.links(distinct, crowd)).collect()}
    for a in values:
        for b in values:
            assert (find(a) == find(b)) == (parts.get(a, a) == parts.get(b, b))


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    docs = spark.createDataFrame([(5, long, 1), (2, long, 2), (2, long, 2), (7, None, 3), (8, "", 4), (9, "own words", 5)],
                                 "doc_id long, text string, fp long")
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [2, 7, 9]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_groups_without_ids_stay_apart(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(300)) for topic in ("sea", "hill", "town")]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[0]), (None, texts[1]), (3, texts[2]), (4, texts[2])],
                                 "doc_id long, text string")
    kept = simhash.one_of_each_group(docs).collect()
    assert sorted(r.text for r in kept) == sorted(texts) and [r.doc_id for r in kept if r.text == texts[2]] == [3]


def test_measures_by_hand():
    text = "a b c d e f g h\na b c d e f g h\n\n# é!\n \n "
    assert quality.measure(text) == (18, 19, 1, 1, 16, 3, 0, 1, 0)
    assert quality.measure(None) == quality.measure("") == (0,) * 9
    words = [b"%d" % w for w in np.random.default_rng(0).integers(0, 2, 300)]
    seen = [tuple(words[i:i + 8]) for i in range(293)]
    inside = {i + k for i, run in enumerate(seen) if seen.count(run) > 1 for k in range(8)}
    assert quality.repeated_words(quality.numbered(words)) == len(inside)


def test_binomial_tail_is_exact():
    for n, k, p in ((50, 3, 0.02), (10, 0, 0.5), (30, 20, 0.1), (5, 5, 0.3)):
        want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert quality.few_rejected(n, k, p) == pytest.approx(want)


def test_rules_reject_junk_and_spare_strata_without_proof(spark):
    good, junk = "some plain words in a line " * 1 + "of text " * 1, "WORDS!! IN!! CAPITALS!! "
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(30)) if i % 5 else " ".join(f"W{i}X{k}!!" for k in range(30)),
             "en" if i < 2000 else None) for i in range(2050)]
    docs = spark.createDataFrame(rows + [(9999, good + junk, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(2050)] + [(1, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert {i for i in range(2000) if i % 5} <= kept and not kept & set(range(0, 2000, 5))
    assert set(range(2000, 2050)) <= kept  # too few labels in their stratum to prove a cutoff
    assert quality.good_documents(docs, labels.limit(0)).count() == 2050


def test_small_strata_get_cutoffs_too(spark):
    rng = np.random.default_rng(3)
    rows = [(i, stratum, bool(good), *(float(x) for x in rng.beta(2, 60, len(quality.RULES)) + (0 if good else 0.5)))
            for start, n, stratum in ((0, 3000, "en"), (10_000, 330, "fr"), (20_000, 60, "nl"))
            for i in range(start, start + n) for good in [i % 10]]
    schema = "doc_id long, stratum string, good boolean, " + ", ".join(f"{rule} double" for rule in quality.RULES)
    labelled = spark.createDataFrame(rows, schema)
    cutoffs = {r.stratum: r for r in quality.proven_cutoffs(labelled).collect()}
    assert set(cutoffs) == {"en", "fr"}  # no cutoff can be proven on 60 documents
    for stratum, got in cutoffs.items():
        fails = {good: np.mean([any(v > got[rule] for rule, v in zip(quality.RULES, r[3:])) for r in rows
                                if r[1] == stratum and r[2] == good]) for good in (True, False)}
        assert fails[True] <= 0.02 and fails[False] == 1


def test_neighbours_agree_with_brute_force_and_leave_out_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 16)).astype("float32")
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0])]
    table = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5, list_size=100, probe_share=1.0)
    by = {}
    for r in got.orderBy("query_id", "rank").collect():
        by.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 50):
        scores = neighbours.cosines(vectors[q].astype(float), vectors.astype(float))
        scores[q] = -2
        assert by.pop(q) == np.lexsort((np.arange(300), -scores))[:5].tolist()
    assert not by and neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few.where("vec_id = 0")).count() == 2

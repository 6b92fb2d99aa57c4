import os

import numpy as np
import pytest

from partsledger.llm import packing, sharding


def _documents(spark, folder, rows):
    # A clashing extra column must not disturb anything.
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, shard string").write.parquet(
        f"{folder}/documents.parquet")
    return folder


def test_longest_first_goes_to_the_least_loaded():
    assert sharding.longest_first([5, 4, 3, 3, 3], 2) == [0, 1, 1, 0, 1]


def test_shards_keep_copies_together_with_even_sizes_and_gapless_slots(spark, scratch_dir):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 17)) for i in range(600)] + [(600, None), (601, "")]
    got = sharding.document_shards(spark, _documents(spark, scratch_dir, rows), 4).toPandas()
    texts = dict(rows)
    assert len(got) == len(rows) and got.groupby(got.doc_id.map(lambda i: texts[i] or "")).shard.nunique().max() == 1
    loads = got.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 200
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_no_documents_give_no_shards(spark, scratch_dir):
    assert sharding.document_shards(spark, _documents(spark, scratch_dir, [])).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_search_keeps_all_pieces_and_never_needs_more_bins(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 200)
    first = packing.best_fit(lengths, 100)
    better = packing.swap_search(first, lengths, 100)
    assert sorted(i for b in better for i in b) == list(range(200))
    assert max(lengths[b].sum() for b in better) <= 100 and len(better) <= len(first)


def test_search_empties_a_bin_that_best_fit_opens():
    lengths = np.array([4, 4, 4, 3, 3, 3, 3, 3, 3])
    bins = [[0, 1], [2, 3], [4, 5, 6], [7, 8]]
    assert len(packing.swap_search(bins, lengths, 10)) == 3


@pytest.mark.parametrize("shortest, longest, most", [(300, 1000, 2650), (500, 900, 2960)])
def test_search_exchanges_mid_length_pieces_of_all_underfull_bins(shortest, longest, most):
    lengths = np.random.default_rng(0).integers(shortest, longest, 8192)
    bins = packing.swap_search(packing.best_fit(lengths, 2048), lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(8192))
    assert max(lengths[b].sum() for b in bins) <= 2048 and len(bins) <= most


def test_packed_pieces_are_whole_documents_with_their_end(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "one two  three\nfour"), (2, None), (3, ""), (4, "word " * 50), (4, "word " * 50)],
                                 "doc_id long, text string")
    rows = packing.packed(packing.materialize(packing.pieces(docs, path, 16, with_ids=True)), 16).toPandas()
    assert rows.groupby("doc_id").length.sum().to_dict() == {1: 5, 2: 1, 3: 1, 4: 102}
    assert rows.ids.map(len).tolist() == (4 * rows.length).tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 16
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    large = (1 << 53) + 1
    docs = spark.createDataFrame([(large, "some words"), (None, "more words"), (-large, None)], "doc_id long, text string")
    assert {r.doc_id for r in packing.pack_documents(docs.coalesce(1)).collect()} == {large, None, -large}

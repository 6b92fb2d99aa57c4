"""Token counts of chunked texts against whole texts encoded by the library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from partsledger.llm.tokencount import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chunks_give_the_counts_of_whole_texts(spark):
    # Made up for the test: parts that a tokenizer splits otherwise, depending on what is next to them.
    parts = ["a", "b", " ", "  ", "\n", "1", "'s", "'", "<|endoftext|>", "<|endof", "é", "漢字", "  \n ", "...", " the",
             "\t", "x" * 90]
    choose = random.Random(7)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 300))) for _ in range(200)]
    texts += [None, "", " ", "z" * 3000, "z" * 3000, "word " * 900]
    docs = spark.createDataFrame([(i % 150, text, 0) for i, text in enumerate(texts)], "row_id long, text string, n_tokens int")
    whole = Tokenizer.from_file(PATH)
    expected = sorted((i % 150, len(whole.encode(text or "", add_special_tokens=False).ids)) for i, text in enumerate(texts))
    for chunk, overlap in ((150, 30), (700, 20)):
        counted = token_counts(docs, PATH, chunk, overlap)
        assert counted.columns == ["row_id", "n_tokens"]
        assert sorted(map(tuple, counted.collect())) == expected


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "text string"), PATH).count() == 0

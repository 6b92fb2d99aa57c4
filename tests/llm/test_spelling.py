"""Spelling variants against a comparison of all words with each other. All words are made up for the tests."""

from __future__ import annotations

from partsledger.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda w: (-counts[w], w)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def found(spark, docs: list[tuple]) -> list[tuple]:
    return [tuple(r) for r in spelling_variants(spark.createDataFrame(docs, "text string, n int, word int")).collect()]


def test_forms_roots_and_counts(spark):
    long = "letter" * 40
    counts = {
        "carburator": 5, "carburetor": 26, "carburettor": 140, "carburretor": 6,  # a chain, and two doubled letters
        "gasket": 50, "gaskets": 10, "basket": 50, "casket": 9,                  # equally common forms
        "élanceur": 30, "elanceur": 6, "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 5,
        long: 40, long[:-1]: 8, long[:100] + "x" + long[101:]: 5, "lonely": 7,
    }
    text = " ".join(" ".join([word] * n) for word, n in counts.items())
    rows = found(spark, [(text.replace("gaskets", "GASKETS"), 1, 1), (None, 1, 1), ("", None, None),
                         ("rarely rarely rarely rarely, five5 short short short short short short", 1, 1)])
    assert len(rows) == len(counts)
    assert set(rows) == variants(counts)


def test_no_documents(spark):
    assert found(spark, []) == []

"""Quality rules for documents, with cutoffs whose false rejections are bounded.

Every text is measured; high shares of symbols, capitals, exclamation marks, repeated lines or
repeated passages mark junk. A quarter of the labelled documents of each stratum (a language) proposes
cutoffs: for each strictness level, the value that only a small share of its good documents exceed.
The two most lenient levels take the largest value of any stratum instead, so that a small stratum's
few documents don't set them too low. The other three quarters are the holdout. Levels are tested
there from the most lenient on, with the exact binomial probability of seeing so few good documents
rejected if the true rate were above the allowed risk; testing stops at the first level that fails,
and the error allowance is divided among the strata. So with probability ``confidence`` no stratum loses more than ``risk`` of its good
documents to the rules. Of the proven levels, the one that best separates the holdout is used; a
stratum without a proven level has no cutoffs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize

#: What each rule measures; a document fails a rule above its stratum's cutoff.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
}
#: Share of good documents that may exceed a rule's cutoff, from lenient to strict.
LEVELS = (0.0, 0.001, 0.002, 0.005)
#: Levels before those: the largest cutoff of any stratum, times these factors.
SHARED = (1.5, 1.0)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_exclamations", "n_stutters")
BLANKS = " \t\n\v\f\r"
WINDOW = 8


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers, from 0."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Of numbered words, those inside any run of ``window`` words (a power of two) that occurs
    twice or more."""
    if len(words) <= window:
        return 0
    runs, width, distinct = words, 1, int(words.max()) + 1
    while width < window:
        if distinct == len(runs):
            return 0
        # Runs of twice the width are pairs of runs that follow each other.
        _, runs = np.unique(runs[:-width] * distinct + runs[width:], return_inverse=True)
        width, distinct = 2 * width, int(runs.max()) + 1
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((edges.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; NULL counts as empty. Words are runs of anything but
    ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    seen: set[str] = set()
    repeated = lines = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            lines += 1
            repeated += line in seen
            seen.add(line)
    letters, numbers = np.frombuffer(data, np.uint8), numbered(words)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, "#*$%&|<>")), repeated,
            repeated_words(numbers), lines, int(((letters >= 65) & (letters <= 90)).sum()), text.count("!"),
            int((numbers[1:] == numbers[:-1]).sum()))


def measures(text: str) -> Column:
    """A struct with the counts of the texts in column ``text``."""
    def measure_all(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(measure, texts), columns=list(COUNTS), dtype="int64")

    return F.pandas_udf(measure_all, ", ".join(f"{name} long" for name in COUNTS))(text)


def base_failed() -> Column:
    """Too short, or more than 30 % repeated passages."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def few_rejected(n: int, rejected: int, risk: float) -> float:
    """Exact probability of at most ``rejected`` of ``n`` if each is rejected with chance ``risk``."""
    if rejected >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
                    + rejected * math.log(risk) + (n - rejected) * math.log1p(-risk))
    total, k = 0.0, rejected
    while k >= 0 and (term > total * 1e-17 or k > n * risk):
        total += term
        term *= k * (1 - risk) / ((n - k + 1) * risk)
        k -= 1
    return min(total, 1.0)


def proven_cutoffs(labelled: DataFrame, risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """One row for each stratum with proven cutoffs: ``stratum`` and a column for each rule.

    ``labelled`` has doc_id, stratum, good (boolean) and the rules' values; it is read twice. An
    empty table, or strata with few good documents, give no row.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    own = (labelled.where((part == 0) & F.col("good")).groupBy("stratum")
           .agg(*(F.percentile_approx(rule, [1 - level for level in LEVELS], 100_000).alias(rule) for rule in RULES)))
    every_stratum = Window.partitionBy(F.lit(0))  # one row each
    shared = own.select("stratum", *RULES, *(F.max(F.col(rule)[0]).over(every_stratum).alias(f"most_{rule}") for rule in RULES))
    levels = F.concat(*(F.array(F.struct(*((F.col(f"most_{rule}") * factor).alias(rule) for rule in RULES)))
                        for factor in SHARED), F.arrays_zip(*RULES))
    # A stored table this small is broadcast, so no stratum's documents meet in one task.
    proposed = materialize(shared.withColumn("levels", levels).select("stratum", F.posexplode("levels").alias("level", "cutoffs")),
                           "proposed-cutoffs")
    fails = F.greatest(*(F.col(rule) > F.col(f"cutoffs.{rule}") for rule in RULES))
    tested = materialize(labelled.where(part > 0).join(proposed, "stratum").groupBy("stratum", "level", "cutoffs").agg(
        F.count_if("good").alias("n_good"), F.count_if(F.col("good") & fails).alias("good_rejected"),
        F.count_if(~F.col("good")).alias("n_bad"), F.count_if(~F.col("good") & fails).alias("bad_rejected")), "cutoffs")
    allowance = (1 - confidence) / max(1, tested.select("stratum").distinct().count())

    def chance(n: pd.Series, rejected: pd.Series) -> pd.Series:
        return pd.Series([few_rejected(a, b, risk) for a, b in zip(n, rejected)], dtype=float)

    p = F.pandas_udf(chance, "double")("n_good", "good_rejected")
    gain = F.expr("bad_rejected / greatest(n_bad, 1) - good_rejected / greatest(n_good, 1)")
    return (tested.withColumn("p", p)
            .withColumn("worst", F.expr("max(p) over (partition by stratum order by level)"))
            .where(F.col("worst") <= allowance).groupBy("stratum")
            .agg(F.max_by("cutoffs", F.struct(gain, -F.col("level"))).alias("cutoffs"))
            .select("stratum", "cutoffs.*"))


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; needs the counts and ``stratum``."""
    limits = cutoffs.withColumnsRenamed({rule: f"most_{rule}" for rule in RULES})
    fails = F.greatest(*(F.coalesce(F.expr(rule) > F.col(f"most_{name}"), F.lit(False)) for name, rule in RULES.items()))
    return (measured.join(limits, "stratum", "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~fails).drop(*(f"most_{rule}" for rule in RULES)))


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (the language; NULL counts as one) and the counts of each text."""
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
                       measures("text").alias("m")).select("doc_id", "stratum", "m.*")


def corpus_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Proven cutoffs from the labelled documents that pass the base rules. A document labelled
    twice counts twice; labels without a quality are left out."""
    labels = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = measured.where(~base_failed()).join(labels, "doc_id").select(
        "doc_id", "stratum", "good", *(F.expr(rule).alias(name) for name, rule in RULES.items()))
    return materialize(proven_cutoffs(materialize(labelled, "labelled")), "proven-cutoffs")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = materialize(with_measures(corpus_table(spark, folder, "documents")), "measures")
    cutoffs = corpus_cutoffs(measured, corpus_table(spark, folder, "labels"))
    return judged(measured, cutoffs).select("doc_id", *COUNTS[:5], "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep.

    Texts are measured again for the verdict: that costs less than moving them to their measures.
    """
    cutoffs = corpus_cutoffs(materialize(with_measures(docs), "measures"), labels)
    measured = docs.select(F.struct(docs["*"]).alias("doc"), F.coalesce("lang", F.lit("")).alias("language"),
                           measures("text").alias("m")).select("doc", F.col("language").alias("stratum"), "m.*")
    return judged(measured, cutoffs).where("kept").select("doc.*")

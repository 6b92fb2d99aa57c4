"""Credentials in texts, with parts that only mean something together.

Assignments of passwords and tokens, access key ids and long hexadecimal strings are reported
wherever they stand. Weaker candidates are common in harmless text: a 40-character key, an account
name, an address. They are reported only next to what completes them: a key needs an identifier in
scope, an account needs a secret, an address needs both. The scope of a part reaches ``scope``
characters beyond either end.

Only built-in functions run. Matches become rows with their position; the interval join of parts in
scope is a sweep over a text's parts in order, which knows the nearest identifier and secret on
either side of each, so many parts close together never form all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in their order of report: name, pattern, role.
KINDS = (
    ("assign", ASSIGNMENT, "secret"),
    ("access", "AKIA[A-Z0-9]{16,}", "identifier"),
    ("hex", "[0-9a-f]{24,}", "secret"),
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", "secret"),
    ("account", r"""(?i)\b(?:client|account|user|tenant)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""",
     "identifier"),
    ("endpoint", r"""https?://[^\s"'<>]+""", "endpoint"),
)
STRONG = 3  # so many of the kinds are reported wherever they stand
LEAST_ASSIGNED = 6
MASK = "[REDACTED]"
BLOCK = 4096


def _matches(text: Column, kind: int) -> Column:
    """Array of (kind, nth, gap, length, counts): the characters since the match before, and whether
    the match is long enough to report."""
    pattern = F.lit(KINDS[kind][1])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # Of an assignment, the assigned value decides.
    counts = (lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= LEAST_ASSIGNED) if kind == 0 else (
        lambda m: F.lit(True))
    return F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
        counts(x["match"]).alias("counts")))


def credential_parts(docs: DataFrame, scope: int = 300) -> DataFrame:
    """One row for each reported part, and one with a NULL ``kind`` for each row of ``docs`` as such:
    row (tells rows apart), doc_id, text_key (hash of the text), kind (index in ``KINDS``), start and
    end in characters, and ``cut_from``, the end of the parts before. NULL texts are empty."""
    text = F.coalesce("text", F.lit(""))
    row = Window.partitionBy("row")
    # The last gap of each array follows the last match and has no match of its own.
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
             .select("row", "doc_id", F.xxhash64("text").alias("text_key"), F.filter(F.flatten(F.array(*(
                 _matches(F.col("text"), kind) for kind in range(len(KINDS))))), lambda x: x["length"].isNotNull())
                 .alias("parts"))
             .select("row", "doc_id", "text_key", F.explode(F.concat(F.array(F.lit(None)), F.col("parts"))).alias("p"))
             .select("row", "doc_id", "text_key", "p.*").repartition("row"))
    placed = (parts.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(
                  Window.partitionBy("row", "kind").orderBy("nth")))
              .withColumn("start", F.col("end") - F.col("length")).where("kind is null or counts"))

    before = row.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = row.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(role: str) -> Column:
        mine = F.col("kind").isin([i for i, k in enumerate(KINDS) if k[2] == role])
        return (F.coalesce(F.col("start") - F.max(F.when(mine, F.col("end"))).over(before) <= scope, F.lit(False))
                | F.coalesce(F.min(F.when(mine, F.col("start"))).over(after) - F.col("end") <= scope, F.lit(False)))

    needs = {"secret": F.col("by_identifier"), "identifier": F.col("by_secret"),
             "endpoint": F.col("by_identifier") & F.col("by_secret")}
    reported = F.col("kind").isNull() | (F.col("kind") < STRONG)
    for kind in range(STRONG, len(KINDS)):
        reported = reported | (F.col("kind") == kind) & needs[KINDS[kind][2]]
    return (placed.withColumn("by_identifier", near("identifier")).withColumn("by_secret", near("secret"))
            .where(reported).withColumn("cut_from", F.coalesce(F.max("end").over(before), F.lit(0)))
            .select("row", "doc_id", "text_key", "kind", "start", "end", "cut_from"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span (start, kind, end), comma-joined in that order."""
    names = F.array(*(F.lit(name) for name, _, _ in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    kind, span = F.col("kind"), F.struct("start", "kind", "end")
    found = credential_parts(corpus_table(spark, folder, "documents")).groupBy("row", "doc_id").agg(
        *(F.count_if(kind == i).alias(f"n_{KINDS[i][0]}") for i in range(STRONG)),
        F.collect_list(F.when(kind < STRONG, span)).alias("strong"), F.collect_list(F.when(kind >= 0, span)).alias("all"))
    return found.select("doc_id", *(f"n_{name}" for name, _, _ in KINDS[:STRONG]),
                        F.sha2(spans_text(F.col("strong")), 256).alias("base_sha256"),
                        spans_text(F.col("all")).alias("spans"))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text cut into blocks, read from the blocks
    that hold them."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(blocks, first + 1, (F.floor(end / BLOCK) - first + 1).cast("int"))
    return F.array_join(held, "").substr((start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported part of ``text`` replaced by ``MASK``, overlapping ones by a single
    one, and ``n_chars`` counted anew where a text changed. All rows stay."""
    marks = materialize(
        credential_parts(docs).where("kind is not null").groupBy("row", "doc_id", "text_key").agg(
            F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("cut_from"), F.struct("cut_from", "start"))))
            .alias("kept"), F.max("end").alias("last_end"))
        .dropDuplicates(["doc_id", "text_key"]).drop("row").withColumnRenamed("doc_id", "marked_id"), "secret-marks")
    joined = docs.join(marks.hint("merge"), docs["doc_id"].eqNullSafe(marks["marked_id"])
                       & (F.xxhash64(docs["text"]) == marks["text_key"]), "left").select(
        F.struct(docs["*"]).alias("doc"), F.when(marks["text_key"].isNotNull(), F.struct(
            marks["kept"], marks["last_end"],
            F.regexp_extract_all(docs["text"], F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"))).alias("cut"))
    masked = F.concat(
        F.array_join(F.transform("cut.kept", lambda k: _between(F.col("cut.blocks"), k["cut_from"], k["start"])), MASK),
        F.lit(MASK), _between(F.col("cut.blocks"), F.col("cut.last_end"), F.length("doc.text")))
    changed = joined.withColumn("doc", F.when(F.col("cut").isNull(), F.col("doc")).otherwise(
        F.col("doc").withField("text", masked)))
    counted = F.when(F.col("cut").isNull(), F.col("doc.n_chars")).otherwise(F.length("doc.text").cast("long"))
    return changed.select(F.col("doc").withField("n_chars", counted).alias("doc")).select("doc.*")

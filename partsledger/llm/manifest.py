"""Merkle manifests: one digest for a table, and proofs that single rows belong to it.

Every language has a binary tree over its documents in order of their ids, and one more tree joins the
languages. Trees are built in blocks of consecutive nodes, many levels at a time.

Rows are checked by octopus multiproofs. A part of the leaves needs few digests beyond its own, as its rows'
proofs share most nodes. So each part lists the nodes that it can neither compute nor has, all of them are
fetched with one join, and the part then computes the shared nodes once and puts the proof of each of its
rows together by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partsledger.session import materialize

#: Levels that are built, or checked, in one group of up to 2 ** LEVELS nodes.
LEVELS = 12
#: The tree over the languages; those of the languages have names that sort after it.
TOP = ""
PLACES = ("tree", "place", "width", "tree_place", "trees", "subroot", "root")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*columns: Column | str) -> Column:
    """The digest of a row's values, each with its length in bytes before it; NULL differs from all values."""
    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` by ``order``, and ``width``, the tree's rows.

    Rows are sorted over the whole cluster, so a tree of any size spreads over many tasks.
    """
    number = F.monotonically_increasing_id()  # the task's number, then 33 bits that count its rows
    rows = materialize(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row_number", number), "sorted-leaves")
    task = F.shiftrightunsigned("row_number", 33).alias("task")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # A tree has one run of rows in each task that holds any.
    runs = rows.groupBy("tree", task).agg(F.count("*").alias("n"), F.min("row_number").alias("first")).select(
        "tree", "task", F.sum("n").over(tree).alias("width"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.withColumn("task", task).join(runs, ["tree", "task"]).withColumn(
        "place", F.col("row_number") + F.col("shift")).drop("task", "shift", "row_number")


def grown(leaves: DataFrame) -> DataFrame:
    """(tree, level, place, digest) of all nodes of the trees over ``leaves`` (tree, place, width, digest).

    Of two neighbours, the digests together give that of the node above; a last one without a neighbour gives
    it alone.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        tree, level, width = group["tree"].iat[0], int(group["level"].iat[0]), int(group["width"].iat[0])
        place, digests, nodes = int(group["place"].iat[0]), group["digest"].tolist(), []
        for above in range(level + 1, level + LEVELS + 1):
            if width == 1:
                break
            digests = [digest(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
            place, width = place // 2, -(-width // 2)
            nodes += [(tree, above, place + i, width, node) for i, node in enumerate(digests)]
        return pd.DataFrame(nodes, columns=columns)

    columns = ["tree", "level", "place", "width", "digest"]
    schema = "tree string, level int, place long, width long, digest string"
    base = leaves.select("tree", F.lit(0).alias("level"), "place", "width", "digest")
    built, level = base, 0
    while not base.where("width > 1").isEmpty():
        block = F.shiftright("place", LEVELS).alias("block")
        above = materialize(base.where("width > 1").groupBy("tree", block).applyInPandas(build, schema), "nodes")
        level += LEVELS
        built, base = built.unionByName(above), above.where(F.col("level") == level)
    return built.drop("width")


def manifest(rows: DataFrame, tree: str = "lang", order: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(leaves, nodes) of ``rows``, which have a ``leaf`` digest each.

    ``leaves`` are the rows with the columns of ``PLACES``, which replace any of these names: their tree, place
    in it and its width, the tree's place among all and their number, and the two roots. Rows with a NULL in
    ``tree`` have a tree of their own, the first. Rows of equal ``order`` follow by their digests, NULL comes
    first. No rows give no leaves.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit("-"))
    kept = F.struct(*(column for column in rows.columns if column not in PLACES))
    leaves = materialize(placed(rows.select(named.alias("tree"), F.col(order).alias("key"), F.col("leaf").alias("digest"),
                                            kept.alias("row")), ["key", "digest"]), "leaves")
    nodes = grown(leaves)
    subroots = nodes.where("place = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("subroot")).select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "subroot")
    subroots = materialize(placed(subroots, ["name"]), "subroots")
    top = grown(subroots.withColumnRenamed("subroot", "digest"))
    root = top.where("place = 0").agg(F.max_by("digest", "level").alias("root"))
    known = subroots.select(F.col("name").alias("tree"), F.col("place").alias("tree_place"),
                            F.col("width").alias("trees"), "subroot").join(F.broadcast(root))
    return leaves.join(known, "tree").select("row.*", *PLACES), nodes.unionByName(top)


def _levels(places: set[int], width: int) -> Iterator[tuple[int, set[int], int]]:
    """The levels below a tree's root: number, those of its places that lie above ``places``, and width."""
    level = 0
    while width > 1:
        yield level, places, width
        places, width, level = {place // 2 for place in places}, -(-width // 2), level + 1


def missing_nodes(tree: str, places: set[int], width: int, tree_place: int, trees: int) -> list[tuple[str, int, int]]:
    """The fewest nodes that, with the leaves at ``places`` of a tree, prove all of these leaves."""
    return [(name, level, place ^ 1)
            for name, known, size in ((tree, places, width), (TOP, {tree_place}, trees))
            for level, above, size in _levels(known, size)
            for place in above if place ^ 1 not in above and place ^ 1 < size]


def proofs(tree: str, leaves: dict[int, str], width: int, tree_place: int, trees: int,
           known: dict[tuple[str, int, int], str]) -> dict[int, list[tuple[bool, str | None]]]:
    """For each of ``leaves`` (digests by place) the steps to the root: whether the other node of the pair comes
    first, and its digest, or None where there is no other. ``known`` has the digests of the missing nodes."""
    known = known | {(tree, 0, place): leaf for place, leaf in leaves.items()}
    for name, places, size in ((tree, set(leaves), width), (TOP, {tree_place}, trees)):
        top = 0
        for level, above, size in _levels(places, size):
            top = level + 1
            for place in {place // 2 for place in above}:
                pair = (known.get((name, level, 2 * place)), known.get((name, level, 2 * place + 1)))
                known[name, top, place] = digest(*filter(None, pair))
        if name == tree:
            known[TOP, 0, tree_place] = known[tree, top, 0]
    return {leaf: [(place % 2 == 1, known.get((name, level, place ^ 1)))
                   for name, start, size in ((tree, leaf, width), (TOP, tree_place, trees))
                   for level, (place,), _ in _levels({start}, size)] for leaf in leaves}


def folded(leaf: str, proof: list[tuple[bool, str | None]]) -> str:
    """The root that ``leaf`` leads to."""
    for first, other in proof:
        leaf = digest(other, leaf) if first else digest(leaf, other or "")
    return leaf


def checked(leaves: DataFrame, nodes: DataFrame, claim: str = "leaf") -> DataFrame:
    """Rows of a manifest's ``leaves``, all or some, each with the digest of its proof (``proof_sha256``: of the
    other nodes' digests, from the leaf up), ``folded_root``, to which the digest in column ``claim`` leads,
    and ``verified``, whether that is the root."""
    def list_missing(part: pa.Table) -> pa.Table:
        tree, width, tree_place, trees, block = (part[c][0].as_py() for c in ("tree", "width", "tree_place", "trees", "block"))
        found = missing_nodes(tree, set(part["place"].to_pylist()), width, tree_place, trees)
        return pa.Table.from_pylist([{"owner": tree, "block": block, "tree": name, "level": level, "place": place}
                                     for name, level, place in found], wanted)

    def fold(part: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, width, tree_place, trees = (part[c][0].as_py() for c in ("tree", "width", "tree_place", "trees"))
        known = {(n["tree"], n["level"], n["place"]): n["digest"] for n in fetched.to_pylist()}
        places = part["place"].to_pylist()
        found = proofs(tree, dict(zip(places, part["leaf"].to_pylist())), width, tree_place, trees, known)
        siblings = [digest(*(other for _, other in found[place] if other)) for place in places]
        roots = [folded(leaf, found[place]) for place, leaf in zip(places, part[claim].to_pylist())]
        return (part.drop_columns("block").append_column("proof_sha256", pa.array(siblings, pa.string()))
                .append_column("folded_root", pa.array(roots, pa.string())))

    wanted = pa.schema({"owner": pa.string(), "block": pa.int64(), "tree": pa.string(), "level": pa.int32(),
                        "place": pa.int64()})
    parts = leaves.withColumn("block", F.shiftright("place", LEVELS))
    missing = (parts.select("tree", "block", "place", "width", "tree_place", "trees").groupBy("tree", "block")
               .applyInArrow(list_missing, "owner string, block long, tree string, level int, place long"))
    fetched = missing.join(nodes, ["tree", "level", "place"])
    schema = StructType([*leaves.schema.fields, StructField("proof_sha256", StringType()), StructField("folded_root", StringType())])
    return (parts.groupBy("tree", "block").cogroup(fetched.groupBy("owner", "block")).applyInArrow(fold, schema)
            .withColumn("verified", F.col("folded_root") == F.col("root")))

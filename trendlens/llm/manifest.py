"""A Merkle manifest of a dataset, and proofs that a document belongs to it.

Every document is a leaf.  Each source has a tree over its documents, and one
more tree joins the sources' roots, so a single root digest stands for the
whole dataset.  While a level has several nodes, each run of ``FANOUT``
neighbours is hashed into one node of the next level.

The nodes form an append log in postorder: a node is written as soon as the
last leaf below it is complete.  Builders work on aligned stretches of
``FANOUT ** DEPTH`` leaves.  Such a stretch is a whole subtree, so its nodes
are one unbroken piece of the log, and builders never wait for each other.
The roots of the pieces are the leaves of the next tier of builders.

In postorder the place of a node follows from its level, its index and the
number of leaves alone.  A proof needs the siblings on the way to the root,
and reads each from its computed place, without an index or a search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.staging import settled

FANOUT = 16  # nodes hashed into one
DEPTH = 3  # levels that one builder adds

PIECES = "tree string, piece long, leaves int, nodes binary, top string"
STEPS = "array<struct<before: string, after: string>>"
PATHS = f"tree string, piece long, subroot string, root string, steps {STEPS}"
DIGEST_BYTES = 32


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a record: every field is ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [x.cast("string") for x in fields]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(leaves: int, fanout: int) -> int:
    """Levels that a tree has above its leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // fanout), levels + 1
    return levels


def log_place(level: int, index: int, leaves: int, levels: int, fanout: int) -> int:
    """Place in the postorder log of the node ``index`` of ``level``.

    Before a node come all nodes up to its own level that are complete when
    its last leaf is, and the higher nodes that were complete before its
    first leaf.
    """
    first = index * fanout**level
    end = min(first + fanout**level, leaves)
    lower = sum(-(-end // fanout**x) for x in range(level + 1))
    return lower + sum(first // fanout**x for x in range(level + 1, levels + 1)) - 1


def postorder_log(digests: list[str], levels: int, fanout: int) -> list[str]:
    """All nodes over ``digests`` in the order in which they become complete."""
    log: list[str] = []
    rows: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, digest in enumerate(digests, 1):
        rows[0].append(digest)
        log.append(digest)
        for level in range(1, levels + 1):
            if number % fanout**level and number < len(digests):
                break
            run = (len(rows[level - 1]) - 1) // fanout * fanout
            rows[level].append(joined_digest(rows[level - 1][run:]))
            log.append(rows[level][-1])
    return log


def _levels_of(piece: int, leaves: int, fanout: int, depth: int) -> int:
    """Levels of a builder's piece; only a piece that is a whole tree has fewer than ``depth``."""
    return depth if piece > 0 else levels_above(leaves, fanout)


class _Piece:
    """Reads siblings from one piece of the log."""

    def __init__(self, piece: int, leaves: int, nodes: bytes, fanout: int, depth: int):
        self.leaves, self.nodes, self.fanout = leaves, nodes, fanout
        self.levels = _levels_of(piece, leaves, fanout, depth)
        self.known: dict[tuple[int, int], list[str]] = {}

    def run(self, level: int, number: int) -> list[str]:
        """The nodes that are hashed together into node ``number`` of the next level."""
        if (level, number) not in self.known:
            count = -(-self.leaves // self.fanout**level)
            indexes = range(number * self.fanout, min((number + 1) * self.fanout, count))
            places = [log_place(level, x, self.leaves, self.levels, self.fanout) * DIGEST_BYTES for x in indexes]
            self.known[level, number] = [self.nodes[x : x + DIGEST_BYTES].hex() for x in places]
        return self.known[level, number]

    def steps(self, leaf: int) -> list[tuple[str, str]]:
        """Siblings before and after the path, level by level, from a leaf to the piece's top."""
        found = []
        for level in range(self.levels):
            number, at = divmod(leaf, self.fanout)
            run = self.run(level, number)
            found.append(("".join(run[:at]), "".join(run[at + 1 :])))
            leaf = number
        return found


def folded(digest: str, steps: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in steps:
        digest = hashlib.sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``ordinal``, the row's number within its tree from 0.

    Rows are sorted into ranges, so a tree of any size spreads over many
    tasks.  A row's number is its place in the range plus the tree's rows in
    earlier ranges.
    """
    ranged = settled(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("range", F.shiftright("place", 33))
    filled = ranged.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = filled.select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(shifts, ["tree", "range"]).withColumn("ordinal", F.col("place") + F.col("shift"))


def _built(leaves: DataFrame, fanout: int, depth: int) -> list[DataFrame]:
    """The log's pieces, one table for each tier of builders, from (tree, ordinal, digest)."""

    def build(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = group.select(["ordinal", "digest"]).sort_by("ordinal")
        digests = rows.column("digest").to_pylist()
        log = postorder_log(digests, _levels_of(key[1].as_py(), len(digests), fanout, depth), fanout)
        return pa.table({
            "tree": pa.array([key[0].as_py()], pa.string()),
            "piece": pa.array([key[1].as_py()], pa.int64()),
            "leaves": pa.array([len(digests)], pa.int32()),
            "nodes": pa.array([bytes.fromhex("".join(log))], pa.binary()),
            "top": pa.array([log[-1]], pa.string()),
        })

    tiers = []
    while True:
        piece = F.expr(f"ordinal div {fanout**depth}").alias("piece")
        grouped = leaves.select("tree", piece, "ordinal", "digest").groupBy("tree", "piece")
        tiers.append(settled(grouped.applyInArrow(build, PIECES)))
        if tiers[-1].where("piece > 0").isEmpty():
            return tiers
        leaves = tiers[-1].select("tree", F.col("piece").alias("ordinal"), F.col("top").alias("digest"))


def _paths_down(pieces: DataFrame, paths: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Extend the paths above ``pieces`` to every leaf of them."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("tree", pa.string()), ("piece", pa.int64()), ("subroot", pa.string()), ("root", pa.string()),
            ("steps", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
        ])
        for batch in batches:
            for row in batch.to_pylist():
                piece = _Piece(row["piece"], row["leaves"], row["nodes"], fanout, depth)
                for at in range(0, row["leaves"], 256):
                    yield pa.RecordBatch.from_pylist([
                        row | {
                            "piece": row["piece"] * fanout**depth + leaf,
                            "steps": [{"before": a, "after": b} for a, b in piece.steps(leaf)] + row["steps"],
                        }
                        for leaf in range(at, min(at + 256, row["leaves"]))
                    ], schema)

    return pieces.join(paths, ["tree", "piece"]).mapInArrow(extend, PATHS)


def _source_key(source: Column) -> Column:
    """A text that is never null and sorts as sources do, a missing one first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def audited(
    docs: DataFrame,
    fields: list[str],
    claims: Mapping[str, Column] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    fanout: int = FANOUT,
    depth: int = DEPTH,
) -> DataFrame:
    """Build the manifest of ``docs`` and check claimed contents of the documents against it.

    A leaf is the digest of ``fields``.  ``claims`` says what someone holds
    in place of a field; fields without a claim are as in ``docs``.

    Returns the id, ``leaf``, ``subroot`` (the source's root), ``root``,
    ``proof_sha256`` (digest of all siblings on the way up, level by level),
    ``folded_root`` (the root that the claimed content and the siblings lead
    to) and ``verified``, whether that is the manifest's root.

    Leaves are ordered by id within their source, missing ids first, then by
    digest.  Repeated rows are leaves of their own.  Missing fields and
    sources are allowed.  An empty table gives an empty result.  Columns that
    aren't named in the call are ignored.
    """
    held = [(claims or {}).get(x, F.col(x)) for x in fields]
    rows = docs.select(
        _source_key(F.col(source_col)).alias("tree"), F.col(id_col).alias("id"),
        leaf_digest([F.col(x) for x in fields]).alias("digest"), leaf_digest(held).alias("claimed"),
    )
    leaves = _numbered(rows, ["id", "digest"])
    tiers = _built(leaves, fanout, depth)

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    joined = settled(_numbered(subroots, ["source"]))
    upper = _built(joined, fanout, depth)
    paths = upper[-1].select("tree", "piece", F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"),
                             F.array().cast(STEPS).alias("steps"))
    for pieces in reversed(upper):
        paths = _paths_down(pieces, paths, fanout, depth)
    paths = paths.withColumnRenamed("piece", "ordinal").join(joined, "ordinal").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("piece"), F.col("digest").alias("subroot"), "root", "steps"
    )
    for pieces in reversed(tiers[1:]):
        paths = _paths_down(pieces, paths, fanout, depth)

    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def check(members: pa.Table, above: pa.Table) -> pa.Table:
        row = above.to_pylist()[0]
        piece = _Piece(row["piece"], row["leaves"], row["nodes"], fanout, depth)
        upward = [(x["before"], x["after"]) for x in row["steps"]]
        proofs, roots = [], []
        for leaf, claimed in zip(members.column("leaf").to_pylist(), members.column("claimed").to_pylist(), strict=True):
            steps = piece.steps(leaf) + upward
            proofs.append(joined_digest([y for x in steps for y in x]))
            roots.append(folded(claimed, steps))
        count = len(members)
        return pa.table({
            "id": members.column("id"),
            "leaf": members.column("digest"),
            "subroot": pa.array([row["subroot"]] * count, pa.string()),
            "root": pa.array([row["root"]] * count, pa.string()),
            "proof_sha256": pa.array(proofs, pa.string()),
            "folded_root": pa.array(roots, pa.string()),
        })

    size = fanout**depth
    members = leaves.select("tree", F.expr(f"ordinal div {size}").alias("piece"), F.expr(f"int(ordinal % {size})").alias("leaf"),
                            "id", "digest", "claimed")
    above = tiers[0].drop("top").join(paths, ["tree", "piece"])
    found = members.groupBy("tree", "piece").cogroup(above.groupBy("tree", "piece")).applyInArrow(
        check, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)

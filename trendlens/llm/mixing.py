"""Mixing sources to target sizes by systematic sampling.

Every document of a source is expected in the mix a fixed number of times:
the source's target size over its present size.  These expected copies are
summed up along the source, a random offset is added, and a document is taken
once for each whole number that the sum crosses at it.  Along the source the
documents go from large to small, so the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words in the mix per word in the corpus
MOST_COPIES = 2  # no document is taken more often
SLICES = 16  # parts of a source's size class that are numbered separately

_GRID = 1 << 20  # offsets are multiples of 1 / _GRID, exact in sums


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Target words of each source, from one row per source (``source``, ``source_size``).

    The sources split ``share`` of all words by weight.  A source takes at
    most ``most`` times its own size; what is over goes to the others by
    weight.  Sources sorted by the level at which they fill up, the level that
    spends the whole budget follows from running sums.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (position + 1).cast("int"))
    )
    weighed = weighed.withColumn("most", F.col("source_size") * float(most))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that does not fill up at its level fixes the level of all behind it.
    every = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    levels = levels.withColumn("level", F.first(open_level, ignorenulls=True).over(every))
    target = F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("most")), F.col("most"))
    return levels.select("source", "source_size", target.alias("target"))


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes each document.

    Returns id, ``source``, ``size`` (words), ``source_size``, ``target`` (of
    the source, in words), ``copies`` and ``taken`` (words, repeats counted).
    The same documents and seed give the same mix.

    A null text has no words; a null source is a source of its own, named
    last.  A source without words has target 0 and is not taken.  Rows with
    equal ids are sampled one by one.  Other columns are dropped, so their
    names don't matter.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    # Along a source: largest size class first (sixteenths of a doubling), then slice, then size.
    rows = rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 16)).withColumn(
        "slice", F.pmod(F.xxhash64("id", "size"), F.lit(SLICES))
    )
    parts = rows.groupBy("source", "class", "slice").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy(F.desc("class"), "slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_GRID)) / _GRID
    parts = _joined(parts, targets, ["source"]).select(
        "source", "class", "slice", "before", "source_size", "target", offset.alias("offset"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
    )
    inside = Window.partitionBy("source", "class", "slice").orderBy(F.desc("size"), "id")
    rows = rows.withColumn("nth", F.row_number().over(inside))
    crossed = F.floor(F.col("expected") * (F.col("before") + F.col("nth")) + F.col("offset"))
    crossed_before = F.floor(F.col("expected") * (F.col("before") + F.col("nth") - 1) + F.col("offset"))
    return (
        _joined(rows, parts, ["source", "class", "slice"])
        .withColumn("copies", crossed - crossed_before)
        .select(
            F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys match each other."""
    renamed = right.withColumnsRenamed({x: f"right_{x}" for x in keys})
    same = [left[x].eqNullSafe(renamed[f"right_{x}"]) for x in keys]
    return left.join(renamed, same).drop(*[f"right_{x}" for x in keys])


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings) -> DataFrame:
    """The mix itself: the documents' rows, each as often as ``mixed`` takes it.

    Rows are matched by id, source and size, so rows equal in all three are
    taken equally often.
    """
    taken = mixed(docs, id_col, text_col, source_col, **settings).groupBy(id_col, "source", "size").agg(
        F.max("copies").alias("copies")
    ).where("copies > 0").select(F.col(id_col).alias("mix_id"), "source", "size", "copies")
    # The struct keeps the documents' columns apart from these.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = (
        F.col(f"doc.{id_col}").eqNullSafe(F.col("mix_id"))
        & F.col(f"doc.{source_col}").eqNullSafe(F.col("source"))
        & (word_count(F.col(f"doc.{text_col}")) == F.col("size"))
    )
    repeated = rows.join(taken, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")

"""Assigning documents to shards by jump consistent hashing.

The shard depends on the document's key and the number of shards only.  There
is no table of ring positions, and when a shard is appended, just the rows
that the new shard receives move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row ranges per shard that are numbered separately.
SLICES = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards`` - 1.

    The key jumps to ever higher shard numbers, drawn from a hash of the key
    and the step, and stays at the last one below ``shards``.  A jump always
    moves up by one or more, so ``shards`` steps are enough.
    """
    if shards < 1:
        raise ValueError("shards must be positive")

    def jump(at: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        onward = F.floor((at["next"] + 1) * (F.lit(float(1 << 31)) / draw))
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(at["next"].alias("shard"), F.least(onward, F.lit(shards).cast("long")).alias("next"))
        )

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards + 1))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def sharded(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard and number the rows of each shard from 0.

    Returns the id with ``size`` (UTF-8 bytes of the text plus 16 for the
    record), ``text_crc32``, ``shard``, ``grown_shard`` (the shard if one more
    existed) and ``slot``, a gapless row number in the shard.

    A null text is empty.  Rows with a null id share one shard, as rows with
    any equal id do.  Other columns are dropped, so their names don't matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    # Numbering a shard in one task would not scale: slices are numbered apart and then lined up.
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(id_col, "text_crc32", "size", F.lit("slice")), F.lit(SLICES)))
    filled = rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = filled.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "slice").orderBy(id_col, "text_crc32", "size")
    numbered = rows.withColumn("nth", F.row_number().over(inside))
    return numbered.join(offsets, ["shard", "slice"]).select(
        id_col, "size", "text_crc32", "shard", "grown_shard", (F.col("offset") + F.col("nth") - 1).alias("slot")
    )

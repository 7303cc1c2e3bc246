"""Parquet tables stored by time block, read and replaced block by block."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class BlockTable:
    """Rows under ``root/block=B/part=P``.

    ``block`` numbers a span of time and ``part`` what was written together,
    such as a landed file or a micro-batch.  Writing a part again replaces
    it, so a job that repeats a step leaves no second copy.  Readers name the
    blocks they need, so the work doesn't grow with the table's age.
    """

    def __init__(self, spark: SparkSession, root: str, columns: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.columns = f"{columns}, block long, part long"

    def _found(self, pattern: str) -> list[list[str]]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [x.getPath().toString().split("/") for x in fs.globStatus(path) or []]

    def blocks(self) -> set[int]:
        return {int(x[-1].removeprefix("block=")) for x in self._found("block=*")}

    def parts(self, part: int | None = None) -> list[tuple[int, int]]:
        """Block and part of everything stored, or of one part."""
        found = self._found(f"block=*/part={'*' if part is None else part}")
        return [(int(x[-2].removeprefix("block=")), int(x[-1].removeprefix("part="))) for x in found]

    def write(self, rows: DataFrame) -> None:
        """Write rows with their block and part, replacing exactly the parts that the rows have."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("block", "part").parquet(self.root)

    def read(self, blocks: Iterable[int] = (), parts: Iterable[tuple[int, int]] = ()) -> DataFrame:
        """The rows of whole blocks, and of single parts given as (block, part).  All of them must exist."""
        folders = [f"{self.root}/block={x}" for x in sorted(blocks)]
        folders += [f"{self.root}/block={x}/part={y}" for x, y in sorted(parts)]
        if not folders:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.schema(self.columns).option("basePath", self.root).parquet(*folders)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.globStatus(path) or []]


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Mark a step as completed by an empty file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()

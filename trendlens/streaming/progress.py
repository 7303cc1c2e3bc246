"""How far event time had come after each micro-batch of a stream."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trendlens.sources.blocks import names_in, write_marker


class Progress:
    """Keeps one number per micro-batch as an empty marker ``N_E`` in ``folder``.

    The marker is written after the batch's results.  A batch that is
    repeated after a restart finds the number before its own again, and so
    finishes the same windows, carts or visits as the first time.  The folder
    belongs to the stream's checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.reached: dict[int, int] = {}
        for name in names_in(spark, folder):
            batch, _, value = name.partition("_")
            self.reached[int(batch)] = int(value)

    def before(self, batch_id: int) -> tuple[int, int] | None:
        """The last completed batch before ``batch_id`` and how far it came, None if there is none."""
        number = max((x for x in self.reached if x < batch_id), default=None)
        return None if number is None else (number, self.reached[number])

    def complete(self, batch_id: int, value: int) -> None:
        write_marker(self.spark, self.folder, f"{batch_id}_{value}")
        self.reached[batch_id] = value

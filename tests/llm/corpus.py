"""Small corpora that the tests build, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

# Extra columns take names that the operators use inside.
SCHEMA = (
    "doc_id long, text string, source string, lang string, block string, id string, size string, "
    "kept_text string, score string, shard string"
)


def documents(spark, texts: list[tuple[int | None, str | None]], sources=("a", "b", None)) -> DataFrame:
    rows = [(i, t, sources[n % len(sources)], "xx", "x", "x", "x", "x", "x", "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int, str | None]]:
    """Nulls, empty, blank, repetitive and very long texts, and passages that several texts share."""
    pick = random.Random(5)
    vocabulary = [f"w{pick.randrange(300)}" for _ in range(2000)]
    texts = []
    for number in range(60):
        parts: list[str] = []
        for _ in range(pick.randrange(1, 5)):
            at = pick.randrange(1900)
            parts += vocabulary[at : at + pick.randrange(30, 90)]
            parts += [pick.choice("abc")] * pick.randrange(0, 70) if pick.random() < 0.5 else [f"x{pick.random()}"]
        texts.append(((number * 7) % 60, "\n ".join(parts) + " "))
    long = " ".join(vocabulary) * 5
    return texts + [
        (100, None), (101, ""), (102, " \t\n"), (103, "a " * 300), (104, "a " * 51), (105, "a b " * 100),
        (106, "b a " * 100), (107, long), (108, long), (109, "é" * 60), (110, "é" * 60), (111, "One Word"),
    ]

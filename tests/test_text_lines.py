"""Reading raw text files back as numbered lines, across file splits."""

from __future__ import annotations

import os

from trendlens.sources.text_lines import read_text_lines


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")


def test_lines_keep_carriage_returns_and_empty_lines(spark, tmp_folder):
    lines = ["a", "b\r", "", "  d ", "é ü", "\r", "last"]
    write(tmp_folder, "one.log", lines)
    got = read_text_lines(spark, tmp_folder).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in got] == [
        ("one.log", i + 1, line) for i, line in enumerate(lines)
    ]


def test_line_numbers_survive_file_splits(spark, tmp_folder):
    big = [f"{i},{'x' * (i % 50)}" for i in range(20000)]
    write(tmp_folder, "big.csv", big)
    write(tmp_folder, "small.csv", ["s1", "s2"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        df = read_text_lines(spark, tmp_folder)
        assert df.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("big.csv", i + 1): line for i, line in enumerate(big)}
    expected.update({("small.csv", 1): "s1", ("small.csv", 2): "s2"})
    assert got == expected


def test_line_numbers_survive_a_changed_number_of_cores(spark, tmp_folder):
    lines = [f"{i},{'x' * (i % 50)}" for i in range(20000)]
    write(tmp_folder, "big.csv", lines)
    names = ("spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes")
    spark.conf.set(names[1], "1024")
    try:
        spark.conf.set(names[0], "4")
        df = read_text_lines(spark, tmp_folder)
        spark.conf.set(names[0], "12")
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        for name in names:
            spark.conf.unset(name)
    assert got == {i + 1: line for i, line in enumerate(lines)}

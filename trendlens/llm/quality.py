"""Judging text quality by weak supervision.

Each rule looks at one property of a text and votes good, votes bad or
abstains.  No rule has to hold by itself.  Expectation-maximisation estimates
each rule's accuracy from its agreement with the others over the whole corpus,
and Bayes' rule turns a text's votes into the probability that it is good.

All work on the texts is done by Spark's built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.mixing import word_count
from trendlens.llm.staging import settled

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (GOOD, ABSTAIN, BAD)


def _characters_of(text: Column, wanted: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, wanted, ""))


def _repeated_words(text: Column) -> Column:
    """Words inside 3-word windows that the text has twice or more, the first time included.

    The windows' fingerprints are sorted with their positions, so that equal
    ones are neighbours.  Texts without an equal pair skip that.
    """

    def by_sorting(prints: Column) -> Column:
        placed = F.sort_array(F.transform(prints, lambda x, i: F.struct(x.alias("print"), i.alias("at"))))

        def starts(rows: Column) -> Column:
            def repeated(row: Column, i: Column) -> Column:
                before = F.get(rows, i - 1)["print"]
                after = F.get(rows, i + 1)["print"]
                return (row["print"].eqNullSafe(before)) | (row["print"].eqNullSafe(after))

            return F.sort_array(F.transform(F.filter(rows, repeated), lambda row: row["at"]))

        def covered(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"), lambda total, x: total + x,
            )

        return _let(_let(placed, starts), covered)

    def windows(words: Column) -> Column:
        last = F.size(words) - 2
        return F.transform(
            F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        )

    def counted(prints: Column) -> Column:
        distinct = F.size(F.array_distinct(prints)) == F.size(prints)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(by_sorting(prints))

    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return _let(_let(words, windows), counted)


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts per document from which the rules vote."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.char_length(F.translate(x, WHITE, "")) > 0)
    return docs.select(
        F.col(id_col),
        word_count(text).alias("n_words"),
        F.char_length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        _characters_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
        _repeated_words(text).alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")).cast("long").alias("n_marks"),
        (word_count(text) - F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]*\p{L}[^\x20\x09-\x0D]*"))).alias(
            "n_bare_marks"
        ),
        _characters_of(text, "!?").cast("long").alias("n_shouts"),
    )


@dataclass(frozen=True)
class Rule:
    """A vote on the share ``measure`` / ``per``: bad above ``bad``, good up to ``good`` if that is given."""

    measure: str
    per: str
    bad: float
    good: float | None = None

    def vote(self) -> Column:
        share = F.col(self.measure) / F.nullif(F.col(self.per), F.lit(0))
        vote = F.when(share > self.bad, BAD)
        return (vote if self.good is None else vote.when(share <= self.good, GOOD)).otherwise(ABSTAIN)


# That a text lacks one defect says little, so only one rule votes good.
RULES = {
    "symbols": Rule("n_symbols", "n_words", bad=0.1),
    "marks": Rule("n_marks", "word_chars", bad=0.2, good=0.1),
    "bare_marks": Rule("n_bare_marks", "n_words", bad=0.2),
    "long_words": Rule("word_chars", "n_words", bad=12.0),
    "capitals": Rule("n_capitals", "word_chars", bad=0.3),
    "shouting": Rule("n_shouts", "n_words", bad=0.2),
    "repeated_lines": Rule("n_dup_lines", "n_lines", bad=0.3),
    "repeated_words": Rule("n_repeat_words", "n_words", bad=0.3),
}


def fitted_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[float]]:
    """Estimate the share of good texts and each rule's accuracy, both as log odds.

    ``patterns`` has the number of texts for each combination of votes, so its
    length is bounded by the number of rules, not of texts.  A rule that votes
    is right with its accuracy, whatever the vote.  Accuracies start at 0.9,
    count as seen right in 9 of 10 earlier votes, and stay at 0.55 or more.
    """

    def log_odds(p: float) -> float:
        return math.log(p / (1 - p))

    total = sum(n for _, n in patterns)
    prior, accuracy = 0.8, [0.9] * len(RULES)
    for _ in range(rounds if total else 0):
        weights = [log_odds(x) for x in accuracy]
        good = [
            1 / (1 + math.exp(-log_odds(prior) - sum(v * w for v, w in zip(votes, weights, strict=True))))
            for votes, _ in patterns
        ]
        before = [prior, *accuracy]
        prior = min(0.99, max(0.5, sum(p * n for p, (_, n) in zip(good, patterns, strict=True)) / total))
        for rule in range(len(accuracy)):
            voted = [(p if votes[rule] == GOOD else 1 - p, n) for p, (votes, n) in zip(good, patterns, strict=True)
                     if votes[rule] != ABSTAIN]
            right = (9 + sum(p * n for p, n in voted)) / (10 + sum(n for _, n in voted))
            accuracy[rule] = min(0.99, max(0.55, right))
        if max(abs(a - b) for a, b in zip(before, [prior, *accuracy], strict=True)) < 1e-9:
            break
    return log_odds(prior), [log_odds(x) for x in accuracy]


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Score every document by the rules' votes.

    Returns the id, the measures, ``quality`` (probability that the text is
    good) and ``good`` (``quality`` is at least ``threshold``).

    A null or empty text has no words: every rule abstains and the share of
    such texts decides.  Rows are judged one by one, so repeated rows get
    equal results.  Other columns are dropped, so their names don't matter.
    """
    votes = {f"vote_{name}": rule.vote() for name, rule in RULES.items()}
    measured = settled(text_measures(docs, id_col, text_col).withColumns(votes))
    counted = measured.groupBy(*votes).count().collect()  # at most 3 ** len(RULES) rows
    prior, weights = fitted_rules([(tuple(row[v] for v in votes), row["count"]) for row in counted])
    score = sum((F.col(vote) * weight for vote, weight in zip(votes, weights, strict=True)), F.lit(prior))
    quality = 1 / (1 + F.exp(-score))
    return measured.withColumn("quality", quality).withColumn("good", F.col("quality") >= threshold).drop(*votes)

"""Language and toxicity models on made-up texts, measured on rows they did not learn from."""

from __future__ import annotations

import random

from corpus import documents
from trendlens.llm.language import languages
from trendlens.llm.toxicity import toxicity_scores

ODD = [(9001, None), (9002, ""), (9003, "123 !?"), (9004, "x" * 50_000), (None, "the thing"), (9001, None)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "id long, label string")


def test_languages_of_held_out_texts(spark):
    pick = random.Random(2)
    syllables = {"north": ["ka", "sto", "vin", "jor"], "south": ["ela", "mio", "ru", "pa"]}
    truth, texts = {}, []
    for number in range(400):
        truth[number] = pick.choice(sorted(syllables))
        words = ["".join(pick.choices(syllables[truth[number]], k=3)) for _ in range(pick.randrange(2, 40))]
        texts.append((number, " ".join(words)))
    learned = labels(spark, [(x, truth[x]) for x in range(200)] + [(201, None), (None, "north")])
    found = languages(documents(spark, texts + ODD), learned).collect()
    assert len(found) == len(texts) + len(ODD)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[x].lang_pred == truth[x] for x in range(200, 400))
    assert [by_id[x].lang_pred for x in (9001, 9002, 9003)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages(documents(spark, texts), learned.limit(0)).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    """70 made-up languages; one has a single labelled text, which quotes another one."""
    pick = random.Random(5)
    syllables = [["".join(pick.choices("abcdefghijklmnoprstuvz", k=3)) for _ in range(12)] for _ in range(70)]

    def text(language: int) -> str:
        return " ".join("".join(pick.choices(syllables[language], k=2)) for _ in range(30))

    texts = [(number, text(number % 70)) for number in range(840)]
    texts[69] = (69, text(69) + " " + text(3))
    learned = labels(spark, [(x, f"l{x % 70:02}") for x in range(560) if x % 70 != 69 or x == 69])
    found = {r.doc_id: r.lang_pred for r in languages(documents(spark, texts), learned).collect()}
    right = sum(found[x] == f"l{x % 70:02}" for x in range(560, 840))
    assert right >= 276
    assert all(found[x] == "l03" for x in range(560, 840) if x % 70 == 3)


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(4)
    truth, texts = {}, []
    for number in range(900):
        truth[number] = int(pick.random() < 0.3)
        words = [f"word{pick.randrange(500)}" for _ in range(pick.randrange(5, 60))]
        if truth[number]:
            words.insert(pick.randrange(len(words)), pick.choice(["Badword,", "worseword"]))  # made up for the test
        texts.append((number, " ".join(words)))
    learned = labels(spark, [(x, str(truth[x])) for x in range(600)])
    found = toxicity_scores(documents(spark, texts + ODD), learned).collect()
    assert len(found) == len(texts) + len(ODD)
    by_id = {r.doc_id: r.score for r in found}
    right = sum((by_id[x] >= 0.7) == bool(truth[x]) for x in range(600, 900))
    assert right >= 291
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in toxicity_scores(documents(spark, texts[:5]), learned.limit(0)).collect()} == {0.5}

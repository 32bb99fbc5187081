from __future__ import annotations

import os
import random

import pytest

from obsflow.llm import queries
from obsflow.llm.toxicity import CLAUSES, Lexicon, fit_toxicity, score_toxicity

LEXICON = Lexicon({b"idiot": 1.0})


def kinds(text: str) -> set[tuple]:
    return {CLAUSES[i] for i, n in enumerate(LEXICON.clauses(text.encode())) if n}


@pytest.mark.parametrize("text, expected", [
    ("nothing here", set()),
    ("Idiots everywhere", {("insult", False, False, False)}),
    ("you are an idiot", {("insult", True, False, False)}),
    ("you, an idiot", {("insult", False, False, False)}),
    ("not an idiot", {("insult", False, False, True)}),
    ("not one of the many idiots", {("insult", False, False, False)}),
    ("she said you idiot. kill it", {("insult", True, True, False)}),
    ("they kill weeds", set()),
    ("i kill, you run", set()),
    ("i will kill you", {("threat", False, False, False)}),
    ("nobody will kill them all", {("threat", False, False, True)}),
])
def test_clauses(text, expected):
    """Marks are: at a target, reported, negated."""
    assert kinds(text) == expected


def test_repeated_stems():
    """A stem that must be repeated counts for different words, more in long texts."""
    lexicon = Lexicon({"zörp".encode(): 1.0}, ["zörp".encode()])
    hits = lambda text: lexicon.clauses(text.encode()).sum()
    assert hits("zörpa") == hits("zörpa zörpa\nzörpa") == 0
    assert hits("zörpa zörpi") == 2
    assert hits("zörpa zörpi" + " word" * 600) == 0
    assert hits("zörpa zörpi zörpo" + " word" * 600) == 3


def test_learns_inflected_insults(spark):
    """``zorp`` is a made-up insult of a made-up language."""
    pick = random.Random(1)
    syllables = ["ka", "lo", "mi", "ter", "sun", "vo", "ri", "pel"]
    word = lambda: "".join(pick.choices(syllables, k=3))
    rows = []
    for i in range(400):
        words = [word() for _ in range(60)]
        if i % 4 == 0:
            words[pick.randrange(60)] = "zorp" + pick.choice(syllables)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(1000, None, None), (1001, "", None), (1002, None, 1), (1003, "idiot " * 50_000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 200 or doc_id > 1001").select("doc_id", "toxic"), "doc_id", "text", "toxic")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(table.withColumn("Toxicity", table.toxic), "text", model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400))
    assert scores[1000] == scores[1001] < 0.5 < scores[1003]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "you poet")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), "doc_id", "text", "toxic")
    assert [r.toxicity >= 0.5 for r in score_toxicity(docs, "text", model).orderBy("doc_id").collect()] == [True, False]
    assert score_toxicity(docs.limit(0), "text", model).count() == 0
    assert_clauses_decide(model)


def assert_clauses_decide(model) -> None:
    """Direct insults score highest, then plain, reported and negated ones."""
    direct, plain, reported, negated, none = (
        [model.score(t) for t in group] for group in (
            (b"you idiot", b"you are an idiot"), (b"what an idiot",), (b"she said he is an idiot",),
            (b"you are not an idiot", b"she said he is not an idiot"), (b"they kill weeds", b"a poet"),
        )
    )
    assert min(direct) > max(plain) >= 0.5 and min(plain) > max(reported) > max(negated) and max(negated + none) < 0.5


def test_held_out_labels(spark):
    """Nearly all toxic texts are found in every language, without a false alarm."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_clauses_decide(queries._toxicity_model(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    rows = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").join(texts, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) >= 0.94
    assert not [r.doc_id for r in rows if r.predicted and not r.toxic]
    assert not [r.doc_id for r in rows if "idiot" in r.text.lower().split() and not r.predicted]
    others = [r.predicted for r in rows if r.toxic and r.lang != "en"]
    assert len(others) > 30 and sum(others) >= 0.9 * len(others)

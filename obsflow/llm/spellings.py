"""Spelling variants: words that differ by one letter, led back to the common form.

Near words are found with asymmetric chunks.  One word is cut into two disjoint
chunks; the other, as long or one letter longer, contributes its grams, with
their positions.  One edit leaves a chunk whole, and the other word holds it
at the same place or one further.  Halves of short words are too common to join
on alone, so the rest of the word is cut the same way: a key is a whole chunk
with the half of the rest that is whole too.  Every pair that shares a key is
verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tables import sliced, texts
from obsflow.session import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter words have too many neighbours by chance, in code points.
MIN_LETTERS = 5
MIN_COUNT = 3
#: A variant's form is at least so many times as frequent.
MIN_RATIO = 2
#: Different words that a Python worker counts before it passes them on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in sliced(batches):
            for body in texts(batch, "body"):
                counts.update(LETTERS.findall(body.lower().decode()))
                if len(counts) >= HELD_WORDS:
                    yield _table(counts)
                    counts.clear()
        yield _table(counts)

    partial = docs.select(F.col(text).alias("body")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _table(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _keys(length: Column, shift: int) -> Column:
    """Keys of a word, for partners of ``length`` letters: (length, quarter left out, the others).

    Two quarters are a chunk.  ``shift`` is how much longer the word is; what
    follows the quarter left out stands so much further in it.
    """
    cut = lambda i: F.floor(length * i / 4).cast("int")
    parts = [
        F.struct(
            length.alias("length"), F.lit(i).alias("edited"),
            F.concat(F.substr("word", F.lit(1), cut(i)), F.lit(" "), F.substr("word", cut(i + 1) + 1 + shift)).alias("chunks"),
        )
        for i in range(4)
    ]
    return F.array(*parts)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words with one letter inserted, deleted or replaced, each pair once.

    ``words`` has different texts in ``word``; nulls are near to nothing.
    """
    length = F.length("word")
    chunks = words.select("word", F.inline(_keys(length, 0)))
    longer = words.select("word", F.inline(_keys(length - 1, 1)))
    grams = chunks.select("*", F.lit(True).alias("same")).union(longer.select("*", F.lit(False)))
    pairs = chunks.withColumnRenamed("word", "a").join(grams.withColumnRenamed("word", "b"), ["length", "edited", "chunks"])
    one_edit = F.levenshtein("a", "b", 1) == 1
    # A letter may be missing at several places ("aab", "aaab"), so a pair may come twice.
    return pairs.where((~F.col("same") | (F.col("a") < F.col("b"))) & one_edit).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    A form is at least twice as frequent as its word, so chains are short and
    have no circles.  Each step doubles the distance that is followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = written(step, "spelling-roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Each word's usual spelling.

    ``words`` has ``word`` and ``n``, as from ``count_words``.  Those with at
    least ``min_letters`` and ``min_count`` are returned: ``form`` is the most
    frequent near word (of equals, the first by code points), or null unless it
    is ``min_ratio`` (above 1) times as frequent; ``root`` is the last of the
    forms that follow from word to word; ``n_near`` counts the near words and
    ``form_n`` is the form's ``n``.
    """
    if min_ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    words = written(words.select("word", "n").where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    pairs = written(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = F.when(-F.col("best.col1") >= min_ratio * F.col("n"), -F.col("best.col1"))
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form_n.alias("form_n"),
        F.when(form_n.isNotNull(), F.col("best.near")).alias("form"),
    ), "spellings")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

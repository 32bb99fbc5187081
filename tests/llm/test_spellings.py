from __future__ import annotations

import re
from collections import Counter

import pytest

from obsflow.llm.spellings import count_words, group_spellings, near_words
from tests.llm.rows import texts


def one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts: dict[str, int]) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = "".join(set("".join(kept)))
    near = {w: [v for v in one_edit(w, letters) if v in kept] for w in kept}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 2 * kept[word]:
            forms[word] = best
    rows = set()
    for word, n in kept.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), kept.get(form)))
    return rows


MADE = {
    "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aabaa": 3, "colour": 100, "color": 99, "colors": 49, "colours": 50, "cölour": 3,
    "kolour": 7, "colou": 3, "olour": 2, "four": 90, "fours": 3, "ééééé": 5, "éééé": 9, "éèééé": 4, "x" * 3000: 9, "x" * 2999 + "y": 4,
    "x" * 2998 + "yz": 4, "abcdefgh": 8, "bcdefgh": 4, "abcdefg": 4, "abcdfgh": 3, "abxcdefgh": 4, "abcdefhg": 4, "tied÷a": 3, "tied÷b": 6, "tied÷c": 6,
}


def test_made_up_words(spark):
    words = spark.createDataFrame(list(MADE.items()), "word string, n long")
    assert set(map(tuple, group_spellings(words).collect())) == expected(MADE)


def test_short_alphabet_finds_every_pair(spark):
    words = {f"{i:b}".replace("0", "a").replace("1", "b") for i in range(1, 256)}
    pairs = near_words(spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")).collect()
    assert len(pairs) == len(set(pairs))
    assert {frozenset(p) for p in pairs} == {frozenset((w, v)) for w in words for v in one_edit(w, "ab") & words}


def test_counts_and_groups_of_documents(spark, docs_folder):
    docs = spark.read.parquet(f"{docs_folder}/documents.parquet")
    counts = Counter()
    for row in docs.select("text").collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lower))
    words = count_words(docs, "text")
    assert dict(map(tuple, words.collect())) == counts
    assert set(map(tuple, group_spellings(words).collect())) == expected(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2), ("12 !", 3)], "text string, n int")
    assert group_spellings(count_words(docs, "text")).isEmpty()
    assert count_words(spark.createDataFrame([(t,) for t in texts()], "text string").limit(0), "text").isEmpty()
    with pytest.raises(ValueError):
        group_spellings(count_words(docs, "text"), min_ratio=1)

"""Each job over documents against a plain, slow version of what it must return."""

from __future__ import annotations

import hashlib
import os
import re
import string

import numpy as np
import pytest
import xxhash

from obsflow.llm import decontamination, queries, simhash
from obsflow.llm.decontamination import cut_contamination, drop_contaminated, find_contamination
from obsflow.llm.licenses import TEMPLATES, THRESHOLD, find_licenses
from obsflow.llm.line_dedup import drop_boilerplate
from obsflow.llm.simhash import drop_near_duplicates
from obsflow.sources.tables import read_table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def bodies(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_secrets(spark, docs_folder):
    rules = [
        ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ]
    got = {r.doc_id: r for r in queries.find_secrets(spark, docs_folder).collect()}
    texts = bodies(spark, docs_folder)
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        spans = [
            (m.start(), k, m.end(), kind)
            for k, (kind, rule, group, least) in enumerate(rules) for m in rule.finditer(text) if len(m.group(group)) >= least
        ]
        kinds = [s[3] for s in spans]
        assert (got[key].n_assign, got[key].n_access, got[key].n_hex) == tuple(kinds.count(r[0]) for r in rules)
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert got[key].base_sha256 == sha(",".join(base)), (key, base, got[key].spans)
        assert set(base) <= set(got[key].spans.split(","))


def test_licenses(spark, docs_folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = {r.doc_id: r for r in queries.license_notices(spark, docs_folder).collect()}
    texts = bodies(spark, docs_folder)
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        places = [
            (i, label) for phrase, label in phrases.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = got[key]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p for _, p in places})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected, (key, text[:200])
        assert {p for _, p in places} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notices_against_all_pairs(spark, docs_folder):
    """Labels and score from every pair of a block and a template."""
    templates = [(label, words.split()) for label, words in TEMPLATES]
    longest = max(len(words) for _, words in templates)
    got = {r.doc_id: r for r in queries.license_notices(spark, docs_folder).collect()}
    for key, text in bodies(spark, docs_folder).items():
        words = WORD.findall(text.translate(LOWER))
        blocks = [set(WORD.findall(line.translate(LOWER))) for line in text.split("\n")]
        blocks += [set(words[i : i + longest]) for i in range(len(words))]
        shares = [(len(set(own) & block) / len(set(own)), label) for label, own in templates for block in {frozenset(b) for b in blocks}]
        shares = [(share, label) for share, label in shares if share >= THRESHOLD]
        base = set(filter(None, got[key].base_labels.split(",")))
        assert got[key].labels == ",".join(sorted(base | {label for _, label in shares})), (key, text[:200])
        assert got[key].score == pytest.approx(1.0 if base else max([s for s, _ in shares], default=0.0))


def test_wrapped_licenses(spark):
    """Notices are found over line ends, but not from words far apart."""
    gpl = " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    apart = gpl.replace("\n", "\n" + "stone " * 40 + "\n")
    docs = spark.createDataFrame([(1, gpl), (2, bsd), (3, apart)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs, "doc_id", "text").collect()}
    assert got == {1: (["gpl"], 1.0), 2: (["bsd"], 1.0), 3: ([], 0.0)}


def slow_fingerprint(text: str, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes: list, links: list[tuple]) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates(spark, docs_folder):
    texts = bodies(spark, docs_folder)
    prints = {k: slow_fingerprint(t) for k, t in texts.items()}
    keys = sorted(prints)
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(keys, links)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, docs_folder).collect()}
    assert got == {k: (f"{prints[k]:016x}", expected[k]) for k in keys}
    kept = drop_near_duplicates(read_table(spark, docs_folder, "documents"), "doc_id", "text")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_comparisons_per_fingerprint_are_bounded(monkeypatch):
    """However many share a variant, each meets few others, and no link is lost."""
    monkeypatch.setattr(simhash, "SMALL_GROUP", 64)
    compared, near = [], simhash.near
    monkeypatch.setattr(simhash, "near", lambda a, b, bits: compared.append(len(a)) or near(a, b, bits))
    for n in (2_000, 20_000):
        # All share 20 bits, and one in ten has a partner at 1 to 6 bits.
        random = np.random.default_rng(n)
        values = random.integers(0, 1 << 44, n, dtype=np.uint64)
        flips = [sum(1 << int(b) for b in random.choice(64, i % 6 + 1, replace=False)) for i in range(n // 10)]
        values = np.unique(np.concatenate((values, values[: n // 10] ^ np.array(flips, np.uint64))))
        compared.clear()
        edges = [(a, b) for pair in simhash.group_trees(np.zeros(len(values)), values, 4) for a, b in zip(*(x.tolist() for x in pair))]
        assert sum(compared) < len(values) * 64 * simhash.SMALL_GROUP / 4
        links = [(a, b) for a in values for b in values[(values > a) & near(values, a, 4)]]
        assert len(links) > n // 20 and components(values.tolist(), edges) == components(values.tolist(), [(int(a), int(b)) for a, b in links])


def slow_contamination(text: str, items: list[tuple], window: int = 13):
    words = WORD.findall(text.translate(LOWER))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall((body or "").translate(LOWER))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), hit, found - {None}


#: Made-up benchmark items: repeated keys, null texts and keys, short and empty items.
ITEMS = [
    (1, "password hunter22 token"), (1, "stone"), (2, None), (3, ""), (None, "one"), (10, "Released under the MIT license"),
    (4, " ".join(["ü token abcdef"] * 6)),
]


def test_contamination(spark, docs_folder):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    if "made" not in docs_folder:
        benchmark = read_table(spark, docs_folder, "benchmark").select("item_id", "text").union(benchmark.where("item_id >= 4"))
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    docs = read_table(spark, docs_folder, "documents")
    texts = bodies(spark, docs_folder)
    whole = find_contamination(docs, benchmark).collect()
    blocks = find_contamination(docs, benchmark, block_words=len(" ".join(t or "" for _, t in items).split()) // 2).collect()
    assert sorted(whole) == sorted(blocks)
    clean = set()
    for row in whole:
        c = row.contamination
        n_words, hit, found = slow_contamination(texts[row.doc_id], items)
        assert (c.n_words, c.n_hit, c["items"]) == (n_words, len(hit), sorted(map(str, found)))
        assert {i for h in c.hits for i in range(h.start, h.end)} == hit
        assert c.contaminated == (len(hit) > 0 and 20 * len(hit) >= n_words)
        if not c.contaminated:
            clean.add(row.doc_id)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == clean
    for row in cut_contamination(docs, benchmark).collect():
        n_words, hit, _ = slow_contamination(texts[row.doc_id], items)
        assert len(WORD.findall((row.text or "").translate(LOWER))) in range(n_words - len(hit) - len(hit), n_words - len(hit) + 1)
        assert hit or row.text == texts[row.doc_id] or row.text is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_listed_items(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    texts = bodies(spark, folder)
    rows = queries.contaminated_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        _, _, found = slow_contamination(texts[row.doc_id], items)
        assert (row.n_items, row.items_sha256) == (len(found), sha(",".join(sorted(map(str, found)))))


def test_long_items_and_equal_hashes(monkeypatch):
    """Made-up items: windows that share a hash are told apart by their words."""
    items = [("a", b"one two three four"), ("b", b"two three four five"), ("b", b"six one two three"), ("c", b"seven")]
    hashes = decontamination._hashes
    monkeypatch.setattr(decontamination, "_hashes", lambda ids, size, m: hashes(ids, size, m) % np.uint64(2 if m == decontamination.MULTIPLIER else 1 << 40))
    windows = decontamination.Windows(items, 3)
    assert windows.sets[3].multiplier != decontamination.MULTIPLIER
    assert windows.find(b"x one two three y seven".split()) == ([(1, 4), (5, 6)], {"a", "b", "c"})
    assert windows.find(b"two three".split()) == ([], set())


def test_boilerplate_lines(spark, docs_folder):
    got = {r.doc_id: r for r in queries.clean_lines(spark, docs_folder).collect()}
    pages = read_table(spark, docs_folder, "documents").select("doc_id", "text", "source").collect()
    sites: dict = {}
    for page in pages:
        lines = frozenset(line.strip(" ") for line in (page.text or "").split("\n")) - {""}
        sites.setdefault(page.source or "", set()).add(lines)
    for page in pages:
        site = sites[page.source or ""]
        held = {}
        for lines in site:
            for line in lines:
                held[line] = held.get(line, 0) + 1
        drop = {line for line, n in held.items() if n >= 5 and n / len(site) > 0.01}
        lines = (page.text or "").split("\n")
        kept = [line for line in lines if line.strip(" ") not in drop]
        assert got[page.doc_id].text == (None if page.text is None else "\n".join(kept))
        assert got[page.doc_id].n_dropped == len(lines) - len(kept)


def test_common_lines_go_and_copied_pages_stay(spark):
    """A menu on 2% of the pages goes; a page copied as often keeps its text."""
    pages = [(i, f"page {i}\nHome | About" if i < 10 else f"page {i}") for i in range(500)]
    pages += [(i, "a story\ntold again") for i in range(500, 520)]
    docs = spark.createDataFrame([(i, "site", text) for i, text in pages], "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, "source", "text").collect()}
    assert got == {i: text.removesuffix("\nHome | About") for i, text in pages}

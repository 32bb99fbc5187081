"""Benchmark passages in training documents.

A benchmark item's windows are its runs of ``window`` consecutive words; an
item with fewer words is one window.  The windows are broadcast as a hash set
and every document's words are scanned for them.  A hash hit is verified on
the words themselves, so results are exact.

The benchmark is read in blocks of at most ``block_words`` words, which bounds
what is broadcast and what the driver holds: some 40 bytes for each word and
some 100 for each different one.  Each further block is one more scan over the
documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tables import add_columns, free_name, texts
from obsflow.llm.words import letter_words
from obsflow.session import written

WINDOW = 13
BLOCK_WORDS = 4_000_000
#: A document is contaminated when at least one word in so many is hit.
ONE_WORD_IN = 20
#: Any odd number will do.
MULTIPLIER = 0x9E3779B97F4A7C15
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
CONTAMINATION = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
    ("contaminated", pa.bool_()),
])


@dataclass(frozen=True)
class WindowSet:
    """Different windows of one length, ordered by hash.

    No two windows share a hash.  Window ``i`` stands at word ``places[i]`` of the
    block and in the items ``items[first[i]:first[i + 1]]``.
    """

    multiplier: int
    hashes: np.ndarray
    places: np.ndarray
    first: np.ndarray
    items: np.ndarray


class Windows:
    """The windows of a block of benchmark items, in arrays."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.keys = [key for key, _ in items]
        number = lambda word: self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        texts = [np.fromiter(map(number, letter_words(text)), np.int32) for _, text in items]
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ids = np.concatenate([np.zeros(0, np.int32), *texts])
        owner = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.ids))
        size_of = np.minimum(lengths, window)[owner]
        self.sets = {
            size: self._window_set(np.flatnonzero((size_of == size) & (left >= size)), owner, size)
            for size in np.unique(size_of).tolist()
        }

    def _window_set(self, starts: np.ndarray, owner: np.ndarray, size: int, multiplier: int = MULTIPLIER) -> WindowSet:
        hashes = _hashes(self.ids, size, multiplier)[starts]
        order = np.lexsort((owner[starts], hashes))
        hashes, starts = hashes[order], starts[order]
        new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        same = np.flatnonzero(~new)
        if any((self.ids[starts[same] + k] != self.ids[starts[same - 1] + k]).any() for k in range(size)):
            return self._window_set(starts, owner, size, multiplier + 2)
        # An item is listed once for each of its windows.
        once = new | np.concatenate(([True], owner[starts][1:] != owner[starts][:-1]))
        first = np.flatnonzero(new[once])
        return WindowSet(multiplier, hashes[new], starts[new], np.append(first, once.sum()), owner[starts[once]])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged (start, end) word ranges that are hit, and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        ranges, found = [], set()
        for size, known in self.sets.items():
            if len(ids) < size:
                continue
            # A window holds known words only.
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(at):
                continue
            hashes = _hashes(ids, size, known.multiplier)[at]
            place = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
            hit = known.hashes[place] == hashes
            if not hit.any():
                continue
            at, place = at[hit], place[hit]
            for k in range(size):
                equal = ids[at + k] == self.ids[known.places[place] + k]
                at, place = at[equal], place[equal]
            ranges += [(i, i + size) for i in at.tolist()]
            for i in np.unique(place).tolist():
                found.update(known.items[known.first[i] : known.first[i + 1]].tolist())
        return merged(ranges), {self.keys[i] for i in found}


def _hashes(ids: np.ndarray, size: int, multiplier: int) -> np.ndarray:
    """A hash of each run of ``size`` word numbers."""
    total = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        total *= np.uint64(multiplier)
        total += ids[k : k + len(total)].astype(np.uint64)
    return total ^ (total >> np.uint64(32))


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch, joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[object, bytes]]]:
    """Items in lists of at most ``block_words`` words.

    A longer item is cut into parts that share ``window - 1`` words, so that every
    window is whole in one of them.
    """
    block_words = max(block_words, window)
    held, total = [], 0
    for row in benchmark.where("text is not null").toLocalIterator():
        words = letter_words(row.text.encode())
        for start in range(0, max(1, len(words) - window + 1), block_words - window + 1):
            part = words[start : start + block_words]
            if held and total + len(part) > block_words:
                yield held
                held, total = [], 0
            held.append((row.item, b" ".join(part)))
            total += len(part)
    yield held


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
    result: str = "contamination",
) -> DataFrame:
    """``docs`` with a column ``result``: what each text shares with the benchmark.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``hits`` (word ranges, end exclusive), ``items`` (sorted texts of
    the item keys found) and ``contaminated``.  Null texts have no words.  An
    item without a key still marks words but is not listed.  An existing
    column of that name is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    fields = "n_words:long,n_hit:long,hits:array<struct<start:long,end:long>>,items:array<string>,contaminated:boolean"
    schema = f"`{result}` struct<{fields}>"
    for k, block in enumerate(_blocks(items, window, block_words)):
        shared = spark.sparkContext.broadcast(Windows(block, window))
        first = k == 0

        def scan(batch: pa.RecordBatch, shared=shared, first=first) -> list[pa.Array]:
            bodies = texts(batch, text)
            earlier = repeat({"hits": [], "items": []}) if first else batch.column(result).to_pylist()
            return [pa.array([_judge(b, shared.value, e) for b, e in zip(bodies, earlier)], CONTAMINATION)]

        docs = add_columns(docs if first else written(docs, "scanned"), schema, scan)
    return docs


def _judge(body: bytes, windows: Windows, earlier: dict) -> dict:
    """The contamination of one text, with what earlier scans found in it."""
    words = letter_words(body)
    ranges, items = windows.find(words)
    ranges = merged(ranges + [(hit["start"], hit["end"]) for hit in earlier["hits"]])
    n_hit = sum(end - start for start, end in ranges)
    return {
        "n_words": len(words),
        "n_hit": n_hit,
        "hits": [{"start": start, "end": end} for start, end in ranges],
        "items": sorted({*earlier["items"], *items} - {None}),
        "contaminated": n_hit > 0 and n_hit * ONE_WORD_IN >= len(words),
    }


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; the rest is unchanged."""
    result = free_name(docs, "contamination")
    found = find_contamination(docs, benchmark, text, result=result)
    return found.where(~F.col(result)["contaminated"]).drop(result)


def cut_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the passages found in the benchmark cut out of the text.

    A cut runs from the first to the last character of the words hit.  Texts
    without a hit stay as they are.
    """

    result = free_name(docs, "contamination")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for body, found in zip(batch.column(text).to_pylist(), batch.column(result).to_pylist()):
            if found["hits"]:
                data = body.encode()
                places = [m.span() for m in WORD.finditer(data)]
                for hit in reversed(found["hits"]):
                    data = data[: places[hit["start"]][0]] + data[places[hit["end"] - 1][1] :]
                body = data.decode()
            out.append(body)
        return [pa.array(out, pa.string())]

    return add_columns(find_contamination(docs, benchmark, text, result=result), f"`{text}` string", cut).select(*docs.columns)

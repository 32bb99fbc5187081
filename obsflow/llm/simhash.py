"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set when more than half of the
hashes of its word shingles have it set.  Documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Links are found with deletion variants.  The fingerprint is cut into so few
segments that, of two linked fingerprints, at least one segment differs in at
most one bit.  Every segment is indexed once for each of its bits, with that
bit left out.  Two segments that differ in one bit are equal without it, so an
equality grouping on the variants brings every linked pair together, and the
full distance is then checked.

Equal fingerprints are collapsed first.  A group of variants emits a tree of
its linked fingerprints and never all pairs.  Groups grow with the corpus, so a
large one is indexed again in the same way by the bits in which its members
still differ, until few are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.components import connected_components
from obsflow.llm.tables import add_columns, texts
from obsflow.llm.words import spaced_words
from obsflow.session import written

BITS = 64
HASH_SEED = 42
#: Hashes whose bits are counted at a time, which bounds memory for long texts.
CHUNK = 1 << 16
#: Fingerprints that are compared with each other without a further index.
SMALL_GROUP = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one UTF-8 text; 0 for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    n = len(words) - last
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[last:].tolist())
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        part = hashes[i : i + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """``docs`` with a column ``fingerprint``, the 64 bits as a signed long."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = np.array([fingerprint(t, shingle) for t in texts(batch, text)], np.uint64)
        return [pa.array(values.view(np.int64))]

    return add_columns(docs, "fingerprint long", compute)


def variant_masks(bits: list[int], max_bits: int) -> list[int]:
    """The bits that each deletion variant keeps, of fingerprints that differ in ``bits`` only.

    ``bits`` are cut into the fewest segments of which one differs by a bit at
    most.  Each segment has one variant for each of its bits, without that bit.
    """
    n = max_bits // 2 + 1
    edges = [len(bits) * i // n for i in range(n + 1)]
    masks = []
    for first, end in zip(edges, edges[1:]):
        segment = sum(1 << bit for bit in bits[first:end])
        masks += [segment & ~(1 << bit) for bit in bits[first:end]]
    return masks


def variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint, segment and left-out bit: ``variant``, ``fingerprint``.

    Different variants may share a hash; that only adds comparisons.
    """
    masks = np.array(variant_masks(list(range(BITS)), max_bits), np.uint64).view(np.int64).tolist()
    rows = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    return prints.select("fingerprint", F.explode(F.array(*rows)).alias("variant"))


def near(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def linked_trees(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that form a tree over each linked set of distinct fingerprints."""
    rest = values
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        found, wave = [], [root]
        while wave and len(rest):
            close = near(rest, wave.pop(), max_bits)
            if close.any():
                found.append(rest[close])
                wave.extend(rest[close])
                rest = rest[~close]
        if found:
            members = np.concatenate(found)
            yield members, np.full(len(members), root)


def group_trees(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect all linked ``values`` with equal ``keys``, which are sorted."""
    starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    ends = np.append(starts[1:], len(keys))
    sizes = ends - starts
    large = sizes > SMALL_GROUP

    # Each value meets the later ones of its group, for all groups at once.
    end = np.repeat(np.where(large, starts, ends), sizes)
    linked = np.zeros(len(keys), bool)
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < end[at]]):
        close = at[near(values[at], values[at + step], max_bits)]
        linked[close] = linked[close + step] = True
        step += 1
    members = np.flatnonzero(linked)
    first = np.concatenate(([0], np.flatnonzero(np.diff(end[members])) + 1, [len(members)]))
    pairs = members[first[:-1][np.diff(first) == 2]]
    partners = members[first[:-1][np.diff(first) == 2] + 1]
    yield values[pairs], values[partners]
    for i in np.flatnonzero(np.diff(first) > 2).tolist():
        yield from linked_trees(values[members[first[i] : first[i + 1]]], max_bits)

    for start, end in zip(starts[large].tolist(), ends[large].tolist()):
        group = values[start:end]
        differing = int(np.bitwise_or.reduce(group ^ group[0]))
        masks = variant_masks([bit for bit in range(BITS) if differing >> bit & 1], max_bits)
        if 0 in masks:  # Too many bits are allowed for a further index.
            yield from linked_trees(group, max_bits)
            continue
        for mask in masks:
            kept = group & np.uint64(mask)
            order = np.argsort(kept)
            yield from group_trees(kept[order], group[order], max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values of ``fingerprint``.  Rows arrive sorted by
    variant, and a task holds the fingerprints of one variant at a time,
    8 bytes each.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def out(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for pair in group_trees(keys, values, max_bits) if len(keys) else ():
                held.append(pair)
                rows += len(pair[0])
                if rows >= CHUNK:
                    yield batch_of(held)
                    held, rows = [], 0
            if rows:
                yield batch_of(held)

        def batch_of(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*pairs)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column("variant").to_numpy()))
            values = np.concatenate((values, batch.column("fingerprint").to_numpy().view(np.uint64)))
            # The last variant may go on in the next batch.
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield from out(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
        yield from out(keys, values)

    indexed = variants(prints, max_bits).repartition("variant").sortWithinPartitions("variant")
    return indexed.mapInArrow(edges, "a long, b long")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component``.

    ``component`` is the smallest key reachable by links, the document's own
    included.  Documents without words have fingerprint 0 and are linked like
    any other.  A null text counts as empty.  Repeated keys give one row each.
    """
    marked = add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("body")), "body", shingle)
    marked = written(marked.select("key", "fingerprint"), "fingerprints")
    prints = written(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    linked = prints.join(nodes, F.col("fingerprint") == F.col("node"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = written(linked.join(smallest, "component").select("fingerprint", "smallest"), "linked-fingerprints")
    labels = prints.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component")
    )
    return marked.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without those that a document with a smaller key stands for.

    One document of each component stays, the one with the smallest key.
    Rows that repeat the key of a kept document stay too.
    """
    groups = near_duplicates(docs, key, text, shingle, max_bits)
    dropped = written(groups.where(F.col(key) != F.col("component")).select(key).distinct(), "near-duplicates")
    return docs.join(dropped, key, "left_anti")

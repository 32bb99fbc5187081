"""How the tokens of two tokenizers correspond, measured over a corpus.

The tokens of both end at common places of a text.  Between two such places
lies a group, and all its tokens of one kind are linked with those of the other.

The links are kept as an inverted index.  A block of documents has, for each pair
of token ids, a compressed bitmap of the documents that link it, and planes for
links that occur more than once.  Bitmaps of different blocks hold different
documents, so merging them adds up their bits: the number of documents with the
pair.  The postings then carry these numbers back to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from obsflow.llm.tables import SLICE_ROWS, sliced
from obsflow.llm.tokens import Tokenizer
from obsflow.session import written

#: Links that are sorted at a time, and tokens of a block, about.
BLOCK = 1_000_000
#: Documents of a block, at most: their numbers have 16 bits.
BLOCK_DOCS = 1 << 16

ALIGNED = "block long, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "block long, pair long, plane int, n_docs int, docs binary"


class BytePieces:
    """Byte-level tokens of a text with a space in front."""

    def __init__(self, tokenizer: Tokenizer | None = None):
        self.tokenizer = tokenizer or Tokenizer()

    @cached_property
    def pieces(self) -> list[bytes]:
        known = {rank: token for token, rank in self.tokenizer.ranks.items()}
        return [known.get(i, b"") for i in range(max(known) + 1)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode(" " + text) for text in texts]


class SentencePieces:
    """Tokens of a SentencePiece model, which puts a space in front of a text itself.

    Without a path, the model is piece_bpe_32k.model in ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
            self.model = model.read()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def pieces(self) -> list[bytes]:
        p = self.processor
        return [
            bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
            for i in range(p.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class _Side:
    """One tokenizer's tokens of several texts in a row, with the group of each."""

    def __init__(self, pieces: list[bytes], rows: list[list[int]]):
        self.counts = np.array([len(row) for row in rows], np.int64)
        self.ids = np.fromiter((i for row in rows for i in row), np.int64, int(self.counts.sum()))
        self.ends = np.cumsum(np.array([len(p) for p in pieces], np.int64)[self.ids])

    def group(self, common: np.ndarray) -> None:
        self.groups = np.searchsorted(common, self.ends)
        self.per_group = np.bincount(self.groups, minlength=len(common))
        self.is_last = np.diff(self.groups, append=-1) != 0

    def distinct(self) -> np.ndarray:
        """Rows of group, id and number: the different ids of each group, by group."""
        keys, times = np.unique(self.groups << 32 | self.ids, return_counts=True)
        return np.stack((keys >> 32, keys & 0xFFFFFFFF, times))


class Aligner:
    """Aligns two tokenizers; ``first`` and ``second`` have ``encode`` and ``pieces``."""

    def __init__(self, first, second):
        self.first, self.second = first, second

    @cached_property
    def labels(self) -> list[bytes]:
        """How each token is written in a group list: its id and what follows it."""
        sides = ((self.first, b",|"), (self.second, b",;"))
        return [b"%d%c" % (i, after) for side, marks in sides for i in range(len(side.pieces)) for after in marks]

    def encode(self, texts: list[str]) -> tuple[list[int], _Side, _Side, np.ndarray]:
        """Numbers of the texts whose tokens of both kinds spell them out, their
        tokens, and the place among them of each group's text.

        The texts stand in a row.  Each ends with a token of both kinds, so no
        group reaches from one text into the next.
        """
        a, b = self.first.encode(texts), self.second.encode(texts)
        spelled = lambda pieces, ids: b"".join(map(pieces.__getitem__, ids))
        kept = [
            i for i, text in enumerate(texts)
            if text and spelled(self.first.pieces, a[i]) == b" " + text.encode() == spelled(self.second.pieces, b[i])
        ]
        a, b = _Side(self.first.pieces, [a[i] for i in kept]), _Side(self.second.pieces, [b[i] for i in kept])
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        a.group(common)
        b.group(common)
        return kept, a, b, np.searchsorted(a.ends[np.cumsum(a.counts) - 1], common)

    def digests(self, a: _Side, b: _Side) -> list[str]:
        """The hash of each text's group list, as in ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + (np.cumsum(b.per_group) - b.per_group)[a.groups]] = 2 * a.ids + a.is_last
        order[np.arange(len(b.ids)) + np.cumsum(a.per_group)[b.groups]] = 2 * (b.ids + len(self.first.pieces)) + b.is_last
        ends = np.cumsum(a.counts + b.counts).tolist()
        return [
            hashlib.sha256(b"".join(map(self.labels.__getitem__, order[start:end].tolist()))[:-1]).hexdigest()
            for start, end in zip([0, *ends], ends)
        ]


def _links(a: np.ndarray, b: np.ndarray, slots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Linked id pairs, the slot of their document and their number, sorted by pair and slot.

    ``a`` and ``b`` have the different ids of each group, ``slots`` its document.
    Links are expanded for some ids of the first kind at a time, so a group of
    very many tokens needs no more memory, and a pair comes whole.
    """
    b_size = np.bincount(b[0], minlength=len(slots))
    b_start = np.cumsum(b_size) - b_size
    groups, ids, times = a[:, np.argsort(a[1], kind="stable")]
    total = np.concatenate(([0], np.cumsum(b_size[groups])))
    borders = np.concatenate((np.flatnonzero(np.diff(ids, prepend=-1)), [len(ids)]))
    at = 0
    while at < len(borders) - 1:
        to = max(at + 1, int(np.searchsorted(total[borders], total[borders[at]] + BLOCK, "right")) - 1)
        rows = np.arange(borders[at], borders[to])
        at = to
        size = b_size[groups[rows]]
        row = np.repeat(rows, size)
        other = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + b_start[groups[row]]
        # An id has fewer than 24 bits, so pair and slot fit into one number.
        keys = (ids[row] << 24 | b[1][other]) << 16 | slots[groups[row]]
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        number = np.add.reduceat((times[row] * b[2][other])[order], first)
        keys = keys[first]
        yield keys >> 40 << 32 | keys >> 16 & 0xFFFFFF, keys & 0xFFFF, number


def _bitmaps(pairs: np.ndarray, slots: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each pair, the number of its slots, and these as bits or, where that is shorter, as 16-bit numbers."""
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(first, append=len(pairs))
    width = -(-n_slots // 8)
    data = slots.astype("<u2")
    short = counts * 2 <= width
    offsets = np.concatenate(([0], np.cumsum(counts[short]) * 2)).astype(np.int32)
    kept = data[np.repeat(short, counts)]
    lists = pa.Array.from_buffers(pa.binary(), int(short.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    bits = np.zeros(width * 8, np.uint8)
    dense = []
    for start, count in zip(first[~short].tolist(), counts[~short].tolist()):
        bits[:] = 0
        bits[data[start : start + count]] = 1
        dense.append(np.packbits(bits).tobytes())
    order = np.concatenate((np.flatnonzero(short), np.flatnonzero(~short)))
    return pairs[first][order], counts[order], pa.concat_arrays([lists, pa.array(dense, pa.binary())])


class _Block:
    """Links of up to ``BLOCK_DOCS`` documents, collected until there are about ``BLOCK`` tokens."""

    def __init__(self, number: int):
        self.number, self.n_slots, self.n_groups, self.n_tokens = number, 0, 0, 0
        self.a, self.b, self.slots = [], [], []

    def add(self, a: _Side, b: _Side, slots: np.ndarray) -> None:
        shift = np.array([[self.n_groups], [0], [0]])
        self.a.append(a.distinct() + shift)
        self.b.append(b.distinct() + shift)
        self.slots.append(slots + self.n_slots)
        self.n_groups += len(slots)
        self.n_slots += len(a.counts)
        self.n_tokens += len(a.ids)

    def postings(self) -> Iterator[dict]:
        """``POSTINGS``: plane 0 has the documents with a pair, plane k those whose
        number of further links has the bit 2^(k-1)."""
        if not self.n_slots:
            return
        for pairs, slots, number in _links(np.hstack(self.a), np.hstack(self.b), np.concatenate(self.slots)):
            further = number - 1
            for plane in range(int(further.max()).bit_length() + 1):
                has = further >> (plane - 1) & 1 == 1 if plane else further >= 0
                if has.any():
                    keys, counts, bitmaps = _bitmaps(pairs[has], slots[has], self.n_slots)
                    yield {
                        "block": np.full(len(keys), self.number), "pair": keys, "plane": np.full(len(keys), plane, np.int32),
                        "n_docs": counts.astype(np.int32), "docs": bitmaps,
                    }


def _aligned(docs: DataFrame, key: str, text: str, aligner: Aligner) -> DataFrame:
    """A row for each document and one for each posting; the columns of the other kind are null."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    ddl = T.StructType.fromDDL
    schema = T.StructType([*ddl("is_document boolean"), rows.schema["key"], *ddl(ALIGNED), *ddl(POSTINGS)[1:]])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = shared.value
        block = _Block(TaskContext.get().partitionId() << 32)
        kinds = None

        def filled(columns: dict, is_document: bool) -> pa.RecordBatch:
            n = len(columns["block"])
            columns["is_document"] = np.full(n, is_document)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in kinds], schema=kinds
            )

        for part in _portions(batches):
            kinds = kinds or to_arrow_schema(schema).set(1, part.schema.field("key"))
            texts = part.column("body").to_pylist()
            kept, a, b, slots = aligner.encode(texts)
            numbers = np.zeros((4, len(texts)), np.int64)
            slot, digests = np.full(len(texts), -1, np.int32), [""] * len(texts)
            if kept:
                links = np.add.reduceat(a.per_group * b.per_group, np.searchsorted(slots, np.arange(len(kept))))
                numbers[:, kept] = a.counts, b.counts, np.bincount(slots), links
                slot[kept] = block.n_slots + np.arange(len(kept))
                for i, digest in zip(kept, aligner.digests(a, b)):
                    digests[i] = digest
            yield filled({
                "key": part.column("key"), "block": np.full(len(texts), block.number), "slot": slot, "groups_sha256": digests,
                **dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers)),
            }, True)
            block.add(a, b, slots)
            if block.n_tokens >= BLOCK or block.n_slots > BLOCK_DOCS - SLICE_ROWS:
                yield from (filled(columns, False) for columns in block.postings())
                block = _Block(block.number + 1)
        yield from (filled(columns, False) for columns in block.postings())

    return rows.mapInArrow(align, schema)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``BLOCK`` bytes of text, or one text, at most."""
    for batch in sliced(batches):
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("body")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + BLOCK, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _returned(postings: DataFrame) -> DataFrame:
    """What the postings add up to for each document: ``n_best`` and ``count_sum``.

    ``postings`` has ``corpus_docs`` and ``is_best`` for each pair.  All rows of
    a block come to one task, which keeps two numbers for each of its documents.
    """
    schema = "block long, slot int, n_best long, count_sum long"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            blocks, plane, n_docs, count, best = (
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "plane", "n_docs", "corpus_docs", "is_best")
            )
            weight = 1 << np.maximum(plane - 1, 0).astype(np.int64)
            bitmaps = batch.column("docs").to_pylist()
            for block in np.unique(blocks).tolist():
                rows = np.flatnonzero(blocks == block)
                is_list = np.array([len(bitmaps[i]) == 2 * n_docs[i] for i in rows])
                lists, dense = rows[is_list], rows[~is_list]
                slots = [np.frombuffer(b"".join([bitmaps[i] for i in lists]), "<u2").astype(np.int64)]
                slots += [np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[i], np.uint8))) for i in dense]
                slots = np.concatenate(slots)
                origin = np.repeat(np.concatenate((lists, dense)), n_docs[np.concatenate((lists, dense))])
                held = sums.get(block, np.zeros((2, 0), np.int64))
                if len(slots) and (size := int(slots.max()) + 1) > held.shape[1]:
                    held = np.pad(held, ((0, 0), (0, size - held.shape[1])))
                np.add.at(held[0], slots, (weight * best)[origin])
                np.add.at(held[1], slots, (weight * count)[origin])
                sums[block] = held
        for block, held in sums.items():
            n = held.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), pa.array(held[0]), pa.array(held[1])],
                ["block", "slot", "n_best", "count_sum"],
            )

    return postings.repartition("block").mapInArrow(add_up, schema)


def align_tokens(docs: DataFrame, key: str, text: str, first=None, second=None) -> tuple[DataFrame, DataFrame]:
    """Documents with the links between their tokens, and the corpus-wide links.

    The first table has a row per document: ``key``, the numbers of tokens
    (``n_a``, ``n_b``), ``n_groups`` and ``n_links``, ``groups_sha256``,
    ``n_best`` (links to the partner that most documents have for the first id,
    ties included) and ``count_sum`` (over its links, the documents with that
    pair).  A null or empty text, and one that either tokenizer changes, has no
    tokens: its numbers are 0 and the hash is empty.  The second table has the
    ids ``a`` and ``b``, ``documents``, ``links`` and ``is_best``.
    """
    found = written(_aligned(docs, key, text, Aligner(first or BytePieces(), second or SentencePieces())), "token-alignment")
    postings = found.where("NOT is_document").select(*[f.name for f in T.StructType.fromDDL(POSTINGS)])
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counts = postings.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_docs")).otherwise(0)).alias("documents"), F.sum(weight * F.col("n_docs")).alias("links")
    )
    a = F.shiftright("pair", 32)
    # A window has one row per id of the second tokenizer, at most.
    top = F.max("documents").over(Window.partitionBy(a))
    counts = written(counts.select("pair", "documents", "links", (F.col("documents") == top).alias("is_best")), "token-pairs")
    scored = postings.join(counts.select("pair", F.col("documents").alias("corpus_docs"), "is_best"), "pair")
    scores = _returned(scored.select("block", "plane", "n_docs", "docs", "corpus_docs", "is_best"))
    own = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    aligned = found.where("is_document").join(scores, ["block", "slot"], "left").select(
        F.col("key").alias(key), *own, zero("n_best"), zero("count_sum")
    )
    ids = counts.select(a.cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "documents", "links", "is_best")
    return aligned, ids

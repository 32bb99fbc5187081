"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut into two halves, each with its own codebook.  The pairs of
nearest codewords form a product grid of cells.  A vector looks for neighbours
in its own cell and in the nearest other cells, in the order of a lower bound
on the distance to the cell, until the target recall is reached.  Every vector
found there is verified by its cosine in double precision.

Equal vectors are collapsed first.  Cells with many vectors are cut into
blocks, and a block emits counts and a tree of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm.components import connected_components
from obsflow.session import written

MIN_COSINE = 0.98
TARGET_RECALL = 0.999
#: Vectors that the codebooks are trained on, at most.
SAMPLE = 20_000
#: Codewords of each half, at least and at most.
CODEWORDS = (8, 256)
#: Vectors of a cell that one task holds at a time.
BLOCK = 2048


class MultiIndex:
    """Codebooks for both halves, and how far to traverse the grid."""

    def __init__(self, sample: np.ndarray, codewords: int, min_cosine: float, recall: float):
        random = np.random.default_rng(0)
        self.size = sample.shape[1]
        self.half = self.size // 2
        self.codebooks = [_codebook(part, codewords, random) for part in self._halves(sample)]
        # The hardest pairs to find: as far apart as the threshold allows, in any direction.
        noise = random.normal(size=sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        cells = self.cells(min_cosine * sample + np.sqrt(1 - min_cosine**2) * noise)
        first, second = self.bounds(sample)
        rows = np.arange(len(sample))
        needed = first[rows, cells // len(self.codebooks[1])] + second[rows, cells % len(self.codebooks[1])]
        self.reach = float(np.quantile(needed, recall)) if len(needed) else 0.0

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def bounds(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per half, a lower bound on the squared distance to each codeword's cell."""
        out = []
        for part, book in zip(self._halves(vectors), self.codebooks):
            far = _squares(part, book)
            best = far.argmin(axis=1)
            gaps = np.sqrt(np.maximum(_squares(book, book), 0))[best]
            to_border = (far - far.min(axis=1, keepdims=True)) / (2 * np.maximum(gaps, 1e-12))
            to_border[np.arange(len(best)), best] = 0
            out.append(to_border**2)
        return out

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (_squares(p, b).argmin(axis=1) for p, b in zip(self._halves(vectors), self.codebooks))
        return first * len(self.codebooks[1]) + second

    def visits(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each vector, the cells within reach, nearest first."""
        for first, second in zip(*self.bounds(vectors)):
            rows, columns = np.flatnonzero(first <= self.reach), np.flatnonzero(second <= self.reach)
            total = first[rows, None] + second[None, columns]
            cells = rows[:, None] * len(second) + columns[None, :]
            near = total <= self.reach
            yield cells[near][np.argsort(total[near], kind="stable")]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _codebook(rows: np.ndarray, codewords: int, random: np.random.Generator) -> np.ndarray:
    """K-means centres."""
    if not len(rows):
        return np.zeros((1, rows.shape[1]))
    centres = np.unique(rows[random.choice(len(rows), min(codewords, len(rows)), replace=False)], axis=0)
    for _ in range(10):
        nearest = _squares(rows, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of unit length, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placed(classes: DataFrame, index: MultiIndex) -> DataFrame:
    """Each vector in its cell, and as a visitor of later cells within reach.

    A pair of cells is visited from one side only.  Vectors of another length
    than the index share one cell per length.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            rows, cells, visitors = [np.flatnonzero(sizes != index.size)], [], []
            cells.append(np.zeros(len(rows[0]), np.int64))
            visitors.append(np.zeros(len(rows[0]), bool))
            usual = np.flatnonzero(sizes == index.size)
            if len(usual):
                vectors = _matrix(batch.column("vector").take(pa.array(usual)), index.size)
                for row, own, seen in zip(usual, index.cells(vectors), index.visits(vectors)):
                    seen = np.concatenate(([own], seen[seen > own]))
                    rows.append(np.full(len(seen), row))
                    cells.append(seen)
                    visitors.append(seen != own)
            out = batch.take(pa.array(np.concatenate(rows)))
            columns = [*out.columns, pa.array(np.concatenate(cells)), pa.array(np.concatenate(visitors))]
            yield pa.RecordBatch.from_arrays(columns, [*out.schema.names, "cell", "visitor"])

    schema = T.StructType([*classes.schema, *T.StructType.fromDDL("cell long, visitor boolean")])
    return classes.mapInArrow(place, schema)


def _verified(placed: DataFrame, min_cosine: float) -> DataFrame:
    """Links of vectors that meet in a block: ``a``, a partner ``b`` and ``n``.

    ``n`` adds up to the number of vectors linked to ``a``, copies included.
    Rows with ``n`` 0 only connect.  Blocks arrive sorted, members first.
    """
    id_field = placed.schema["id"]
    schema = T.StructType([T.StructField("a", id_field.dataType), T.StructField("b", id_field.dataType), T.StructField("n", T.LongType())])
    keys = ["label", "size", "cell", "block"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, ids, copies, roots = None, None, None, None, None

        def out(a: pa.Array, b: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([a, b, pa.array(n.astype(np.int64))], ["a", "b", "n"])

        def close(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Links among the members of a block that is complete."""
            nonlocal members, ids, copies, roots
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            members, ids = _matrix(rows.column("vector"), rows.column("size")[0].as_py()), rows.column("id")
            copies = rows.column("copies").to_numpy()
            near = members @ members.T >= min_cosine
            np.fill_diagonal(near, False)
            roots = _roots(near)
            linked = np.flatnonzero(near.any(axis=1))
            if len(linked):
                yield out(ids.take(pa.array(linked)), ids.take(pa.array(roots[linked])), near[linked] @ copies)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            codes = [batch.column(k).to_numpy(zero_copy_only=False) for k in (*keys, "visitor")]
            changed = np.any([c[1:] != c[:-1] for c in codes], axis=0)
            starts = np.concatenate(([0], np.flatnonzero(changed) + 1, [len(batch)]))
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                block, visitor = tuple(c[start] for c in codes[:-1]), codes[-1][start]
                part = batch.slice(start, end - start)
                if block != current:
                    if waiting:
                        yield from close(waiting)
                    current, waiting, members = block, [], None
                if not visitor:
                    waiting.append(part)
                    continue
                if waiting:
                    yield from close(waiting)
                    waiting = []
                if members is None:
                    continue
                near = _matrix(part.column("vector"), members.shape[1]) @ members.T >= min_cosine
                guests = np.flatnonzero(near.any(axis=1))
                for guest in guests.tolist():
                    trees = np.unique(roots[near[guest]])
                    n = np.zeros(len(trees))
                    n[0] = near[guest] @ copies
                    yield out(part.column("id").take(pa.array([guest] * len(trees))), ids.take(pa.array(trees)), n)
                hosts = np.flatnonzero(near.any(axis=0))
                if len(hosts):
                    count = part.column("copies").to_numpy() @ near[:, hosts]
                    yield out(ids.take(pa.array(hosts)), ids.take(pa.array(roots[hosts])), count)
        if waiting:
            yield from close(waiting)

    order = [*keys, "visitor"]
    return placed.repartition(*keys).sortWithinPartitions(*order).mapInArrow(links, schema)


def _roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric relation, the first row of its connected set."""
    roots = np.full(len(near), -1)
    for row in range(len(near)):
        if roots[row] >= 0:
            continue
        roots[row] = row
        wave = np.zeros(len(near), bool)
        wave[row] = True
        while wave.any():
            wave = near[wave].any(axis=0) & (roots < 0)
            roots[wave] = row
    return roots


def link_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row per vector with its links to vectors of the same label.

    Returns ``key``, ``n_links`` (other vectors with a cosine of at least
    ``min_cosine`` that were found), ``component`` (smallest key reachable by
    links, its own included) and ``kept`` (whether it is that key).  Vectors
    without a label, and vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing.  Keys must be unique.
    """
    spark = rows.sparkSession
    items = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    usable = F.coalesce(
        F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    classes = written(
        items.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")),
        "vector-classes",
    )
    sizes = classes.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (2, 0)
    sample = classes.where(F.col("size") == size).select("vector").sample(min(1.0, SAMPLE / max(total, 1)), 0).limit(SAMPLE)
    trained = _matrix(sample.toArrow().column("vector").combine_chunks(), size) if total else np.zeros((0, size))
    # More vectors get more cells, so that a cell's size stays the same until the
    # codebooks are full, at some 13 million vectors.
    codewords = int(np.clip(np.sqrt(total) / 14, *CODEWORDS))
    shared = MultiIndex(trained, codewords, min_cosine, recall)

    placed = _placed(classes, shared)
    cell = ["label", "size", "cell"]
    counts = _placed(classes, shared).where("not visitor").groupBy(*cell).count().where(F.col("count") > BLOCK)
    large = written(counts.select(*cell, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-cells")
    blocks = F.coalesce("blocks", F.lit(1))
    home = F.when(~F.col("visitor"), F.pmod(F.xxhash64("id"), blocks).cast("int"))
    # A member visits the later blocks of its own cell.
    spread = placed.join(large, cell, "left").withColumn("home", home)
    spread = spread.withColumn("block", F.explode(F.sequence(F.coalesce("home", F.lit(0)), blocks - 1)))
    spread = spread.withColumn("visitor", F.col("visitor") | (F.col("block") != F.col("home")))
    links = written(_verified(spread.select("id", "vector", "copies", *cell, "block", "visitor"), min_cosine), "vector-links")

    nodes = connected_components(links.select("a", "b"))
    found = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    classes = classes.join(found, "id", "left").join(nodes.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    single = items.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    result = items.where(usable).join(classes, ["label", "vector"]).select("id", "n_links", "component").union(single)
    return result.select(F.col("id").alias(key), "n_links", "component", (F.col("id") == F.col("component")).alias("kept"))

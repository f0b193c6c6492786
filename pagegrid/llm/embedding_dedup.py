"""Near-duplicate vectors of the same label by cosine, without missing any.

Vectors are turned so that their leading dimensions hold most of their spread
(principal components).  Two unit vectors with a cosine of ``c`` are at most
``sqrt(2 - 2c)`` apart, in the first dimension too, so it is cut into cells of
that width and only vectors of one cell or of two neighbours are compared.

Cells are cut into tiles, and two tiles are compared dimension by dimension: the
products of the leading ones are summed first, and what the others can still
add is bounded by the product of their norms.  Pairs that cannot reach the
threshold any more are left out of the rest of the sum.

Equal vectors are one node with a size, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.llm.components import connected_components
from pagegrid.session import materialize

MIN_COSINE = 0.98
#: Vectors in a tile, on average at most.
TILE = 2048
#: The first dimensions to be summed; each further step doubles the number.
LEADING = 8
#: Pairs are summed one by one once at most this share of them is left.
FEW = 0.01
#: Longer vectors keep their own order of dimensions, which costs time only.
LONGEST = 4096


def vector_digest(vector: np.ndarray) -> bytes | None:
    """Tells different vectors apart; None if the vector has no direction."""
    vector = vector.astype(np.float64) + 0.0  # one zero, not two
    return blake2b(vector, digest_size=16).digest() if np.isfinite(vector).all() and vector.any() else None


def with_digest(vectors: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """``id, label, digest, vector`` for every row of ``vectors``."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vector_digest(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else None for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.binary()), batch.column(2)], names=["id", "label", "digest", "vector"])

    types = dict(vectors.dtypes)
    return vectors.select(vec_id, label, vector).mapInArrow(
        digests, f"id {types[vec_id]}, label {types[label]}, digest binary, vector {types[vector]}")


def units(vectors: np.ndarray, turn: np.ndarray | None) -> np.ndarray:
    """Rows of length one in double precision, turned if their length is that of ``turn``."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors if turn is None or vectors.shape[1] != len(turn) else vectors @ turn


def principal_axes(classes: DataFrame) -> np.ndarray | None:
    """The principal components of all vectors of the most common length, as columns."""
    size = F.size("vector")
    common = classes.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None or common["count"] < 2 or common["size"] > LONGEST:
        return None
    rows = classes.where(size == common["size"]).select(array_to_vector(F.col("vector").cast("array<double>")).alias("v"))
    return PCA(k=common["size"], inputCol="v", outputCol="turned").fit(rows).pc.toArray()


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of ``a`` and ``b``, all of length one, with ``min_cosine`` or more."""
    start, end, size = 0, LEADING, a.shape[1]
    norms = lambda x: np.sqrt((x[:, end:] ** 2).sum(axis=1))
    least = min_cosine - 1e-12  # bounds may be off by rounding
    total = a[:, :end] @ b[:, :end].T
    while end < size:
        alive = total + np.outer(norms(a), norms(b)) >= least
        if np.count_nonzero(alive) <= FEW * alive.size:
            break
        start, end = end, 2 * end
        total += a[:, start:end] @ b[:, start:end].T
    else:
        return np.nonzero(total >= min_cosine)
    i, j = np.nonzero(alive)
    sums = total[i, j]
    while end < size and len(i):
        start, end = end, 2 * end
        sums += np.einsum("nd,nd->n", a[i, start:end], b[j, start:end])
        alive = sums + norms(a)[i] * norms(b)[j] >= least
        i, j, sums = i[alive], j[alive], sums[alive]
    return i[sums >= min_cosine], j[sums >= min_cosine]


def smallest_reached(i: np.ndarray, j: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` the smallest one reached over the links of place ``i``
    to place ``j``."""
    order = np.argsort(nodes)
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    i, j = rank[i], rank[j]
    low = np.arange(len(nodes))
    while True:
        before = low.copy()
        least = np.minimum(low[i], low[j])
        np.minimum.at(low, i, least)
        np.minimum.at(low, j, least)
        low = low[low]
        if (low == before).all():
            return nodes[order][low[rank]]


def first_coordinate(vector: np.ndarray, turn: np.ndarray | None) -> float:
    """Where a vector lies in the first dimension once it is turned."""
    unit = units(vector[None], None)[0]
    return float(unit @ turn[:, 0] if turn is not None and len(turn) == len(unit) else unit[0])


def tile_links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """``node, links, root`` for ``classes`` (``node, label, size, vector``): for each
    pair of tiles and each node with links there, how many vectors it links to and
    the smallest node that it reaches."""
    shared, width = classes.sparkSession.sparkContext.broadcast(principal_axes(classes)), sqrt(2 - 2 * min_cosine) + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(first_coordinate(v.values.to_numpy(), shared.value) // width) for v in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "cell"])

    types = dict(classes.dtypes)
    placed = materialize(classes.select("node", "label", "size", "vector").mapInArrow(
        cells, f"node long, label {types['label']}, size long, vector {types['vector']}, cell long"
    ).withColumn("length", F.size("vector")), "vector-cells")
    block = ["label", "length", "cell"]
    counts = placed.groupBy(*block).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = materialize(
        placed.join(counts, block).groupBy(*block, F.pmod(F.xxhash64("node"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("node", "size", "vector")).alias("rows")), "vector-tiles")

    a = tiles.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("cell", F.col("cell") + F.col("step")).alias("a")
    b = tiles.alias("b")
    pairs = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in block] + [(F.col("a.step") == 1) | (F.col("a.tile") <= F.col("b.tile"))])
    pairs = pairs.select(F.col("a.rows").alias("a"), F.col("b.rows").alias("b"),
                         ((F.col("a.step") == 0) & (F.col("a.tile") == F.col("b.tile"))).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tiles = [batch.column(c)[row].values.flatten() for c in (0, 1)]
                same = batch.column(2)[row].as_py()
                a, b = (units(t[2].flatten().to_numpy().reshape(len(t[0]), -1), shared.value) for t in tiles)
                i, j = close_pairs(a, b, min_cosine)
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j += len(a)
                if not len(i):
                    continue
                node, size = (np.concatenate([t[c].to_numpy() for t in tiles[:2 - same]]) for c in (0, 1))
                links = np.bincount(i, size[j], len(node)) + np.bincount(j, size[i], len(node))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[linked]) for x in (node, links.astype(np.int64), smallest_reached(i, j, node))],
                    names=["node", "links", "root"])

    return pairs.mapInArrow(compare, "node long, links long, root long")


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id, n_links, component`` for every row of ``vectors``: how many other vectors
    of its label have a cosine of at least ``min_cosine`` to it, and the smallest id
    that it reaches over such links.

    Cosines are taken in double precision.  Vectors link with nothing if they or
    their label are null, if they are empty or zero, or if they hold a null or a
    number that is not finite; vectors of different lengths do not link.  Repeated
    rows are copies and link with each other.  A null id is never a component's
    smallest unless no other is there.  No rows give no rows.
    """
    rows = materialize(with_digest(vectors, vec_id, vector, label), "vector-digests")
    key = ["label", "digest"]
    rows_of = rows.where("label is not null and digest is not null")
    classes = materialize(
        rows_of.groupBy(*key).agg(F.min("id").alias("lead"), F.count("*").alias("size"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    links = materialize(tile_links(classes, min_cosine), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (classes.drop("vector").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    nodes = materialize(nodes, "vector-nodes")
    first = nodes.groupBy("root").agg(F.min("lead").alias("component"))
    found = nodes.join(first, "root").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), "component")
    return rows.drop("vector").join(found, key, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))

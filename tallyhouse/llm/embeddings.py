"""Near-duplicate vectors by cosine, compared tile by tile in PCA order.

Vectors are turned into the basis of their principal axes.  For every pair of
tiles the leading coordinates are multiplied first; the product of the norms of
what is left bounds the rest, so almost all pairs stop there.  Pairs that may
still reach the threshold are computed in full, in double precision.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_arrow, saved
from tallyhouse.llm.components import components

#: Every tile meets every other one, so each vector travels as often as there are tiles.  A large table is cut into tiles
#: of so many bytes of double precision, a small one into tiles that give each core some pairs of tiles.
TILE_BYTES = 16 << 20
LEAST_TILE = 4096
PAIRS_PER_CORE = 4
MOST_TASKS = 4096
#: Products of leading coordinates that are held at once.
BLOCK = 1 << 22


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(column) -> np.ndarray:
    """Unit vectors; dividing by the largest component first keeps tiny and huge vectors exact."""
    vectors = _matrix(column)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moments(batches):
    total = 0
    for batch in batches:
        if batch.num_rows:
            units = _units(batch.column(0))
            total = total + units.T @ units
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["m"])


def _first_axis(batches, axis, names):
    for batch in batches:
        place = _units(batch.column(2)) @ axis if batch.num_rows else np.zeros(0)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=names)


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups in ``labels`` that the links a-b connect; a label is the group's first place."""
    while True:
        ra, rb = labels[a], labels[b]
        apart = ra != rb
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (labels != labels[labels]).any():
            labels = labels[labels]


def compare(units: np.ndarray, left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float, lead: int = 16):
    """Yields index pairs (i, j) of ``left`` x ``right`` with cosine of at least ``threshold``, block by block."""
    turned = units @ axes
    bounds = []
    for stop in (lead, min(4 * lead, turned.shape[1])):
        rest = np.sqrt(np.maximum(0, 1 - (turned[:, :stop] ** 2).sum(axis=1)))
        bounds.append(np.column_stack([turned[:, :stop], rest]))
    quick = bounds[0].astype(np.float32)  # single precision errs by less than the margin of 1e-5
    step = max(1, BLOCK // max(1, len(right)))
    for start in range(0, len(left), step):
        rows = left[start : start + step]
        i, j = np.nonzero(quick[rows] @ quick[right].T >= threshold - 1e-5)
        for part in range(0, len(i), 1 << 17):
            a, b = rows[i[part : part + (1 << 17)]], right[j[part : part + (1 << 17)]]
            may = np.einsum("ij,ij->i", bounds[1][a], bounds[1][b]) >= threshold - 1e-9
            a, b = a[may], b[may]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
            yield a[near], b[near]


def _compare_tiles(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """For every vector with links between two tiles: (node, links, root), root being the smallest one reached here."""
    order = pc.sort_indices(table["node"])
    table = table.take(order)
    nodes, copies, tiles = (table[c].to_numpy() for c in ("node", "copies", "tile"))
    units, cell = _units(table["embedding"]), table["other"].to_numpy()
    first, last = min(tiles[0], cell[0]), max(tiles[0], cell[0])
    left, right = np.flatnonzero(tiles == first), np.flatnonzero(tiles == last)
    links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for a, b in compare(units, left, right, axes, threshold):
        if first == last:
            a, b = a[a != b], b[a != b]
        links += np.bincount(a, copies[b], len(nodes)).astype(np.int64)
        if first != last:
            links += np.bincount(b, copies[a], len(nodes)).astype(np.int64)
        labels = _join_labels(labels, a, b)
    found = links > 0
    return pa.table({"node": nodes[found], "links": links[found], "root": nodes[labels[found]]})


def tile_count(count: int, length: int, cores: int) -> int:
    """Number of tiles for ``count`` vectors of ``length`` components."""
    busy = math.isqrt(2 * PAIRS_PER_CORE * cores) + 1
    return max(-(-count * length * 8 // TILE_BYTES), min(-(-count // LEAST_TILE), busy))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int | None = None) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``, ``component_id`` is the smallest
    vec_id reachable over links, ``kept`` marks that vector.  Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing, and vectors of different length never link.  Equal vectors are compared
    once.  ``tile`` is the number of vectors in a tile; by default it follows from the table (see ``tile_count``).
    """
    usable = "embedding is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    rows = vectors.select("vec_id", "embedding")
    fine = rows.where(f"coalesce({usable}, false)")
    distinct = saved(fine.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    found = None
    for length, count in distinct.groupBy(F.size("embedding")).count().collect():  # one round per vector length
        same = distinct.where(F.size("embedding") == length)
        sums = map_arrow(same.select("embedding"), _moments, "m array<double>").select(F.posexplode("m")).groupBy("pos").agg(F.sum("col"))
        moments = np.zeros(length * length)
        for place, value in sums.collect():  # length squared numbers
            moments[place] = value
        axes = np.linalg.eigh(moments.reshape(length, length))[1][:, ::-1].copy()
        tiles = -(-count // tile) if tile else tile_count(count, length, vectors.sparkSession.sparkContext.defaultParallelism)
        schema = same.select("node", "copies", "embedding").schema.add("place", "double")
        placed = map_arrow(same.select("node", "copies", "embedding"), partial(_first_axis, axis=axes[:, 0], names=schema.names), schema)
        placed = saved(placed, "vector-places")
        cuts = placed.agg(F.percentile_approx("place", [k / tiles for k in range(1, tiles)] or [0.5], 100 * tiles)).first()[0] if tiles > 1 else []
        own = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("place"))) if cuts else F.lit(0)
        cells = placed.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        cells = cells.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        # Pairs of tiles are small to send but long to compare: they stay in tasks of their own.
        cells = cells.repartition(min(tiles * (tiles + 1) // 2, MOST_TASKS), "low", "high")
        compared = _per_cell(cells, axes, threshold)
        found = compared if found is None else found.unionByName(compared)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(found, "vector-links")
    groups = components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = saved(
        distinct.join(links, "node", "left").join(groups, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector-groups",
    )
    joined = rows.join(labelled, "embedding", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _per_cell(cells: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, axes, threshold)

    return cells.groupBy("low", "high").applyInArrow(run, "node long, links long, root long")

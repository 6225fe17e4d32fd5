"""Near-duplicate vectors by an exact metric range join.

On the unit sphere a cosine of at least c is a distance of at most
``r = sqrt(2 - 2c)``.  Pivots split the sphere into cells of the points
nearest to each, and cells are cut into blocks that fit into a task.  Partners
in two cells lie within ``r`` of the plane midway between their pivots, so a
point meets only the blocks of cells whose plane is that near.

Points meet twice.  First all of them do, rounded to a byte for each
component: with the length of what rounding took away, these give an upper
bound of the cosine that excludes nearly every pair.  Then whole vectors are
compared, but only those that have a possible partner, and only with the
blocks that hold one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from waveshape.llm.components import components
from waveshape.llm.storage import stored

#: There are about CELLS cells, but more if they had over MOST_POINTS points, and fewer if they had under CELL_SIZE.
CELLS, CELL_SIZE, MOST_POINTS = 6, 8192, 1 << 18
#: Points of two blocks that are compared at once.
OWN_BLOCK, OTHER_BLOCK = 512, 4096


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, each scaled to length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            yield int(size), part, _units(part.column("vector"))


def _squares(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances of points on the unit sphere to each pivot."""
    return 2 - 2 * points @ pivots.T


def _counter(pivots: dict[int, np.ndarray]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many points each cell has."""
        for size, _, points in _by_length(batches):
            cells, n = np.unique(_squares(points, pivots[size]).argmin(axis=1), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), size), pa.int32()), pa.array(cells, pa.int32()), pa.array(n, pa.int64())], ["size", "cell", "n"])

    return count


def _rounded_type(size: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("key", "<i8"), ("step", "<f4"), ("loss", "<f4"), ("steps", "i1", (size,))])


def _rounded(part: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
    """Points in whole steps, at most 127 for a component, and what that may add to a cosine."""
    out = np.empty(len(points), _rounded_type(points.shape[1]))
    out["id"], out["key"] = part.column("id").to_numpy(), part.column("key").to_numpy()
    out["step"] = np.abs(points).max(axis=1) / 127
    step = out["step"].astype(np.float64)[:, None]
    out["steps"] = np.clip(np.rint(points / step), -127, 127)
    lost = np.sqrt(((points - out["steps"] * step) ** 2).sum(axis=1))
    out["loss"] = lost + lost**2 / 2 + 1e-6 + 6e-8 * points.shape[1]  # |ex| + |ey| + |ex||ey| at least for a pair, and single precision
    return out


def _dealer(pivots: dict[int, np.ndarray], pieces: dict[int, np.ndarray], reach: float):
    """Deals rounded points to every pair of blocks, their own and one within reach, many in a row."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part, points in _by_length(batches):
            squares, centres, count = _squares(points, pivots[size]), pivots[size], pieces[size]
            home = squares.argmin(axis=1)
            apart = np.sqrt(np.maximum(0, _squares(centres, centres)))
            near = squares - squares.min(axis=1)[:, None] <= 2 * reach * apart[home] + 1e-9
            first = np.cumsum(count) - count
            rounded = _rounded(part, points)
            block = first[home] + rounded["key"] % count[home]
            out = []
            for own in np.unique(block):
                rows = np.flatnonzero(block == own)
                for cell in np.flatnonzero(near[rows].any(axis=0)):
                    packed = rounded[rows[near[rows, cell]]].tobytes()
                    out += [(size, min(own, b), max(own, b), own, packed) for b in range(first[cell], first[cell] + count[cell])]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            for begin in range(0, len(out), 64):
                columns = zip(*out[begin : begin + 64])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["size", "a", "b", "block", "points"])

    return deal


def _sides(blocks: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(blocks == a), np.flatnonzero(blocks == b)


def _finder(cosine: float):
    def find(key: tuple, group: pa.Table) -> pa.Table:
        """The points of two blocks that may have a partner in the other, or in the same one if both are."""
        size, a, b = (k.as_py() for k in key)
        blocks, packed = group.column("block").to_numpy(), group.column("points").to_pylist()
        left, right = (np.frombuffer(b"".join(packed[i] for i in side), _rounded_type(size)) for side in _sides(blocks, a, b))
        hit_left, hit_right = np.zeros(len(left), bool), np.zeros(len(right), bool)

        def matrix(points: np.ndarray, loss: int) -> np.ndarray:
            out = np.ones((len(points), size + 2), np.float32)
            np.multiply(points["steps"], points["step"][:, None], out=out[:, :size])
            out[:, size + loss] = points["loss"]
            return out

        whole = matrix(left, 0)
        for begin in range(0, len(right), OTHER_BLOCK):
            part = matrix(right[begin : begin + OTHER_BLOCK], 1).T
            for top in range(0, min(len(left), begin + OTHER_BLOCK) if a == b else len(left), OWN_BLOCK):
                close = whole[top : top + OWN_BLOCK] @ part >= cosine
                if a == b and top + OWN_BLOCK > begin:
                    close &= np.arange(top, top + close.shape[0])[:, None] < np.arange(begin, begin + close.shape[1])
                if close.any():
                    hit_left[top : top + OWN_BLOCK] |= close.any(axis=1)
                    hit_right[begin : begin + OTHER_BLOCK] |= close.any(axis=0)
        found = [(left[hit_left | hit_right], a)] if a == b else [(left[hit_left], a), (right[hit_right], b)]
        ids, keys = (np.concatenate([points[c] for points, _ in found]) for c in ("id", "key"))
        block = np.repeat([n for _, n in found], [len(points) for points, _ in found])
        same = [pa.array(np.full(len(ids), n), pa.int32()) for n in (size, a, b)]
        return pa.table([*same, pa.array(block, pa.int32()), pa.array(ids), pa.array(keys)], ["size", "a", "b", "block", "id", "key"])

    return find


def _roots(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (tree[nodes] != nodes).any():
        nodes = tree[nodes]
    return nodes


def _joiner(cosine: float):
    def join(key: tuple, group: pa.Table) -> pa.Table:
        """Per point of two blocks the vectors linked with it, and the smallest id of its links' tree."""
        _, a, b = (k.as_py() for k in key)
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        vectors = group.column("vector").combine_chunks()
        left, right = _sides(group.column("block").to_numpy(), a, b)
        tree = np.arange(len(ids))
        links = np.zeros(len(ids), np.int64)
        for begin in range(0, len(right), OTHER_BLOCK):
            others = right[begin : begin + OTHER_BLOCK]
            points = _units(vectors.take(pa.array(others))).T
            for top in range(0, len(left), OWN_BLOCK):
                part = left[top : top + OWN_BLOCK]
                similar = _units(vectors.take(pa.array(part))) @ points >= cosine
                similar &= ids[part][:, None] != ids[others]
                links[part] += similar @ copies[others]
                if a != b:
                    links[others] += copies[part] @ similar
                for k in np.flatnonzero(similar.any(axis=1)):
                    nodes = np.append(others[similar[k]], part[k])
                    roots = _roots(tree, nodes)
                    tree[roots] = tree[nodes] = roots.min()
        tree = _roots(tree, tree)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, tree, ids)
        out = np.flatnonzero(links > 0)
        return pa.table({"id": ids[out], "links": links[out], "root": least[tree[out]]})

    return join


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def link_embeddings(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``, in double precision.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (the id is its component's).

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths with each other.
    Rows with a null id link with nothing, have a null component and are kept.
    Ids are expected to be unique; rows that repeat an id count as its links.
    Other columns are ignored.
    """
    number = "float" if isinstance(vectors.schema[vector_column].dataType.elementType, FloatType) else "double"
    unsigned = F.transform(F.col(vector_column).cast(f"array<{number}>"), lambda c: c + F.lit(0.0).cast(number))  # no -0.0
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), unsigned.alias("vector"))
    usable = F.col("id").isNotNull() & _usable(F.col("vector"))
    keys = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")]
    classes = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.select("id", "copies", *keys, "vector"), "distinct-vectors")
    pivots, most = {}, {}
    for size, count in classes.groupBy(F.size("vector")).count().collect():
        most[size] = min(MOST_POINTS, max(CELL_SIZE, -(-count // CELLS)))
        chosen = classes.where(F.size("vector") == size).orderBy("key", "id").limit(max(1, round(count / most[size]))).select("vector")
        pivots[size] = _units(pa.array([row.vector for row in chosen.collect()], pa.list_(pa.float64())))
    pieces = {size: np.ones(len(p), np.int64) for size, p in pivots.items()}
    cells = classes.select("vector").mapInArrow(_counter(pivots), "size int, cell int, n long")
    for size, cell, n in cells.groupBy("size", "cell").agg(F.sum("n")).collect():
        pieces[size][cell] = -(-n // most[size])
    rounded = classes.select("id", "key", "vector").mapInArrow(
        _dealer(pivots, pieces, float(np.sqrt(2 - 2 * cosine))), "size int, a int, b int, block int, points binary")
    possible = stored(
        rounded.groupBy("size", "a", "b").applyInArrow(_finder(cosine), "size int, a int, b int, block int, id long, key long"),
        "possible-links",
    )
    found = stored(
        possible.join(classes.select("id", "key", "copies", "vector"), ["id", "key"])
        .groupBy("size", "a", "b").applyInArrow(_joiner(cosine), "id long, links long, root long"),
        "vector-links",
    )
    groups = components(found.select("id", "root")).withColumnRenamed("node", "class")
    links = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    known = classes.select("key", "key2", F.col("id").alias("class"), "copies").join(links, "class", "left").join(groups, "class", "left")
    component = F.coalesce("component", "class", "id")
    return rows.where(usable).select("id", *keys).join(known, ["key", "key2"]).select(
        F.col("id").alias(id_column),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    ).union(
        rows.where(~usable).select("id", F.lit(0).cast("long"), "id", F.lit(True))
    )

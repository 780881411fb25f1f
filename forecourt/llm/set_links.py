"""Exact links between similar sets that are not yet known to belong together.

With all sets in one order, rarest element first, two similar sets share an element of their short
prefixes. Sets that merely share a common passage have none in common, however many there are. The
others meet in tiles of bounded size, and a tile returns a spanning forest instead of its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.batches import Ragged, find
from forecourt.operators.joins import attach
from forecourt.storage.scratch import materialize

# One side of a tile holds about this many elements, and every set counts as at least so many.
_TILE_ELEMENTS = 1 << 18
_LEAST_SET_ELEMENTS = 1 << 9
_MATRIX_COLUMNS = 4096


def meets_jaccard_threshold(shared, first_size, second_size, percent: int):
    """Whether sets with ``shared`` elements have that Jaccard similarity, for arrays or columns."""
    return 100 * shared >= percent * (first_size + second_size - shared)


def link_components(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all components holding two sets of at least ``percent`` similarity.

    ``sets`` has ``doc_id``, ``component``, ``n_shingles`` and ``shingles`` and is read repeatedly.
    Sets of the largest component in a neighbourhood are not compared with each other.
    """
    neighbours = materialize(_build_candidate_groups(sets, percent))
    load = F.sum(greatest("n_shingles", lit(_LEAST_SET_ELEMENTS))).alias("load")
    grids = (
        neighbours.groupBy("neighbourhood", "component")
        .agg(load)
        .groupBy("neighbourhood")
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            ceil((F.sum("load") - F.max("load")) / _TILE_ELEMENTS).alias("rows"),
            ceil(F.sum("load") / _TILE_ELEMENTS).alias("columns"),
        )
    )
    members = attach(neighbours, grids, ["neighbourhood"]).where("rows > 0")
    tiles = members.join(sets.select("doc_id", "shingles"), "doc_id").select(
        "neighbourhood", "component", "shingles", inline(_assign_tiles())
    )

    def link(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, percent)

    return tiles.groupBy("neighbourhood", "row", "column").applyInArrow(
        link, "a long, b long"
    )


def _build_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of sets such that any two similar ones of different components share a group."""
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").count().where("count > 1")
    commonest_first = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    # A pair whose rarest shared element is this one shares at most `reach` elements.
    prefixes = materialize(
        attach(postings, shared, ["shingle"], "inner")
        .withColumn("reach", row_number().over(commonest_first).cast("long"))
        .join(sets.drop("shingles"), "doc_id")
        .where(100 * col("reach") >= percent * col("n_shingles"))
    )
    # Elements that are first held by the same set share a group, which saves most repeats.
    mixed = (
        prefixes.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("neighbourhood"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
            F.min("n_shingles").alias("smallest"),
        )
        .where("is_mixed")
    )
    return (
        attach(prefixes, mixed, ["shingle"], "inner")
        .where(
            meets_jaccard_threshold(
                col("reach"), col("n_shingles"), col("smallest"), percent
            )
        )
        .select("neighbourhood", "doc_id", "component", "n_shingles")
        .distinct()
    )


def _assign_tiles() -> Column:
    """A set's tiles: one column of the grid and, outside the largest component, one row of it."""

    def place(row: Column, column: Column, is_stray: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_stray).alias("is_stray")
        )

    def every(bands: str) -> Column:
        return sequence(lit(0), col(bands) - 1)

    own_row, own_column = (
        pmod(xxhash64("doc_id"), col(n)) for n in ("rows", "columns")
    )
    as_partner = transform(every("rows"), lambda row: place(row, own_column, False))
    as_stray = transform(every("columns"), lambda column: place(own_row, column, True))
    in_largest = col("component") == col("largest")
    return when(in_largest, as_partner).otherwise(concat(as_partner, as_stray))


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    sets = Ragged.from_lists(tile["shingles"])
    is_stray = tile["is_stray"].to_numpy()
    strays = np.flatnonzero(is_stray)
    partners = np.flatnonzero(~is_stray)
    shared = _intersection_sizes(sets.take(strays), sets.take(partners))
    sizes = sets.lengths
    rows, columns = np.nonzero(
        meets_jaccard_threshold(shared, sizes[strays, None], sizes[partners], percent)
    )

    components, nodes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = _find_roots(len(components), nodes[strays[rows]], nodes[partners[columns]])
    linked = roots != np.arange(len(roots))
    return pa.table({"a": components[linked], "b": components[roots[linked]]})


def _intersection_sizes(first: Ragged, second: Ragged) -> np.ndarray:
    """The product of two incidence matrices, taken over a bounded number of elements at a time."""
    common = np.intersect1d(first.values, second.values)
    sides = [
        (len(s.lengths), s.owners, find(common, s.values)) for s in (first, second)
    ]
    shared = np.zeros((len(first.lengths), len(second.lengths)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, len(common))
        matrices = []
        for count, owners, columns in sides:
            inside = (start <= columns) & (columns < end)
            matrices.append(np.zeros((count, end - start), np.float32))
            matrices[-1][owners[inside], columns[inside] - start] = 1
        shared += (matrices[0] @ matrices[1].T).astype(np.int64)
    return shared


def _find_roots(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The lowest node that each of ``count`` nodes can reach over the given edges."""
    roots = np.arange(count)
    while (roots[first] != roots[second]).any():
        ends = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(*ends), np.minimum(*ends))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

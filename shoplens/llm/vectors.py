"""Near-duplicate vectors: an exact join of all pairs within a cosine, label by label.

On the unit sphere a least cosine is a largest distance, the radius. A few of the
vectors serve as pivots, and each vector belongs to the cell of its nearest one. By the
triangle inequality no vector beyond a cell's boundary is nearer than the boundary
itself, so only vectors within the radius of it are copied into the next cell. Each
cell then finds its links on its own, and large cells are split into blocks.

Equal vectors are joined as one, so a vector that repeats a million times costs no
more than another. The more dimensions the vectors fill evenly, the more of them lie
near a boundary; clustered ones, as real embeddings are, stay in their cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import smallest_reachable
from shoplens.operators.skew import salted_left_join
from shoplens.session import checkpoint_dir

MIN_COSINE = 0.98
CELL_ROWS = 1_024
# Pivots travel to every task. Beyond them cells grow and are split into more blocks.
MAX_PIVOTS = 1_024
# Vectors of its own, and of its own and its guests, that a task holds for one cell.
OWN_BLOCK, BLOCK = 2_048, 16_384
_SLICE = 512


def widen(matrix: np.ndarray, width: int) -> np.ndarray:
    """The matrix with columns of zeros added up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """One row of length 1 per vector, in double precision; shorter vectors end in zeros."""
    rows = [np.asarray(vector, float) for vector in vectors]
    width = max(map(len, rows), default=1)
    matrix = np.stack([row if len(row) == width else np.pad(row, (0, width - len(row)))
                       for row in rows]) if rows else np.zeros((0, width))
    matrix /= np.abs(matrix).max(1, keepdims=True)  # or squares may overflow
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, not all of them zero."""
    infinite = F.lit(float("inf"))
    return F.coalesce(
        ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(distinct: DataFrame, radius: float) -> np.ndarray:
    """Pivots for cells of about :data:`CELL_ROWS` vectors, more than two radii apart.

    They are thinned out of a sample of at most eight times :data:`MAX_PIVOTS` vectors.
    Which vectors are pivots changes the cells but never the links.
    """
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MAX_PIVOTS, -(-largest // CELL_ROWS))
    sample = distinct.select("vector", "key").orderBy("key").limit(8 * wanted).toPandas()
    vectors, far = unit_vectors(sample["vector"]), 1 - 2 * radius * radius
    chosen: list[int] = []
    for at in range(len(vectors)):
        if len(chosen) < wanted and (vectors[chosen] @ vectors[at] < far).all():
            chosen.append(at)
    return vectors[chosen]


def cells_of(units: np.ndarray, pivots: np.ndarray, radius: float) -> list[list[int]]:
    """Per vector its own cell, then the later cells whose boundary is within the radius.

    A pair across a boundary meets once, in the later of its two cells.
    """
    width = max(units.shape[1], pivots.shape[1])
    pivots = widen(pivots, width)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-30))
    cells = []
    for start in range(0, len(units), _SLICE):
        near = widen(units[start:start + _SLICE], width) @ pivots.T
        own = near.argmax(1)
        to_boundary = (near.max(1, keepdims=True) - near) / apart[own]
        reached = (to_boundary <= radius + 1e-9) & (np.arange(len(pivots)) > own[:, None])
        cells += [[int(home), *np.flatnonzero(row).tolist()] for home, row in zip(own, reached)]
    return cells


def links_of_block(block: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """How many links each vector has in a block of a cell, and links that span its components.

    ``first`` marks vectors of the cell that are compared with all ``second`` ones; a
    vector that is not of the cell (``own``) is met from this side alone.
    """
    units, copies = unit_vectors(block["vector"]), block["copies"].to_numpy()
    ids, own = block["id"].to_numpy(), block["own"].to_numpy()
    first, second = (np.flatnonzero(block[side]) for side in ("first", "second"))
    counts, component, links = np.zeros(len(block), np.int64), np.arange(len(block)), []
    guests = np.flatnonzero(~own[second])
    for start in range(0, len(first), _SLICE):
        part = first[start:start + _SLICE]
        near = units[part] @ units[second].T >= min_cosine
        counts[part] += near @ copies[second]
        counts[second[guests]] += copies[part] @ near[:, guests]
        for at, row in zip(part, near):
            found = np.unique(component[np.append(second[row], at)])
            if len(found) > 1:
                links += [(ids[found[0]], ids[other]) for other in found[1:]]
                component[np.isin(component, found)] = found[0]
    some = counts > 0
    counted = pd.DataFrame({"left": ids[some], "mark": block["mark"].to_numpy()[some],
                            "links": counts[some]})
    joined = pd.DataFrame(links, columns=["left", "right"], dtype="int64")
    return pd.concat([counted.astype("Int64"), joined.astype("Int64")])[
        ["left", "right", "mark", "links"]]


def _deal_blocks(placed: DataFrame) -> DataFrame:
    """One row per vector and block that needs it; a cell of usual size is one block."""
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("own") / OWN_BLOCK).cast("int").alias("firsts"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("seconds"))
    dealt = placed.join(sizes, ["label", "cell"]).where("firsts > 0").withColumns({
        "row": F.pmod("mark", "firsts").cast("int"),
        "column": F.pmod(F.xxhash64("mark"), "seconds").cast("int")})
    as_first = F.when(F.col("own"), F.transform(
        F.sequence(F.lit(0), F.col("seconds") - 1),
        lambda column: F.struct(F.col("row").alias("row"), column.alias("column"))))
    as_second = F.transform(F.sequence(F.lit(0), F.col("firsts") - 1),
                            lambda row: F.struct(row.alias("row"), F.col("column").alias("column")))
    blocks = F.explode(F.when(F.col("own"), F.array_union(as_first, as_second)).otherwise(as_second))
    return dealt.withColumn("block", blocks).select(
        "label", "cell", F.col("block.row").alias("block_row"),
        F.col("block.column").alias("block_column"), "id", "mark", "copies", "vector", "own",
        (F.col("own") & (F.col("block.row") == F.col("row"))).alias("first"),
        (F.col("block.column") == F.col("column")).alias("second"))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and component of every vector among those of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Two vectors are linked when
    their cosine is at least ``min_cosine``. Returns vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id that links lead to, its own included) and
    kept, true for one vector of each component.

    One row per input row. Repeated rows are linked like other equal vectors, and rows
    that share a vec_id are in one component. Rows without vec_id or label, and vectors that
    are null, zero, or hold a null, NaN or infinite number, link with nothing and are kept.
    Vectors of unequal length are compared as if zeros followed the shorter one. Other
    columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    linkable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))
    # Two hashes stand for label and vector: 128 bits, so that different ones never meet.
    key = F.when(linkable, F.struct(
        F.xxhash64("label", "embedding").alias("mark"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("check")))
    marked = vectors.select("vec_id", "label", F.col("embedding").alias("vector"), key.alias("key"))
    distinct = marked.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).checkpoint()
    pivots = choose_pivots(distinct, radius)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cells=cells_of(unit_vectors(batch["vector"]), pivots, radius))

    nodes = distinct.select("id", F.col("key.mark").alias("mark"), "copies", "label", "vector")
    kinds = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    placed = nodes.mapInPandas(place, f"{kinds}, cells array<int>").checkpoint().select(
        "id", "mark", "copies", "label", "vector", F.posexplode("cells").alias("at", "cell")
    ).withColumn("own", F.col("at") == 0).drop("at")
    found = (_deal_blocks(placed).groupBy("label", "cell", "block_row", "block_column")
             .applyInPandas(lambda block: links_of_block(block, min_cosine),
                            "left bigint, right bigint, mark bigint, links bigint").checkpoint())

    counts = found.where("links is not null").groupBy(
        F.col("left").alias("id"), "mark").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(found.where("right is not null").select("left", "right"))
    results = (distinct.select("key", "id", F.col("key.mark").alias("mark"))
               .join(counts, ["id", "mark"]).join(roots, F.col("id") == F.col("node"), "left")
               .select(F.col("key").alias("own_key"), (F.col("links") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    out = salted_left_join(marked.select("vec_id", "key"), results, "key", "own_key", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))

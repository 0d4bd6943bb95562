"""Points that lie near each other, found by an index of small boxes.

Equal points are merged and keep their number.  The rest are cut into blocks
along a curve that visits nearby places one after another, so a block covers a
small box.  Boxes meet where they share a cell of a coarse grid, and only blocks
no further apart than the radius exchange points, each just the points that can
reach the other's box.  The rows moved so follow the neighbours, not the square
of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from repolens.operators.ranking import global_position
from repolens.session import shared_dir

#: Halvings of each column's range along the curve.
LEVELS = 20
#: Cells per column of the coarse grid at most.
CELLS = 16


def join_spread(many: DataFrame, one: DataFrame, keys: Sequence[str], by: str, parts: int = 64) -> DataFrame:
    """Join a table whose keys may be very frequent with one that has each key once.

    Frequent keys are split into ``parts`` by a hash of ``by``; each part fetches
    its row of ``one`` once, so no task gets all rows of a key.
    """
    spread = many.withColumn("_part", F.pmod(F.hash(by), F.lit(parts)))
    fetched = spread.select(*keys, "_part").distinct().join(one, list(keys))
    return spread.join(fetched, [*keys, "_part"]).drop("_part")


@dataclass
class Points:
    """All rows (``id`` and columns), their distinct vectors in blocks, the box of each block, and the near blocks found so far."""

    rows: DataFrame
    vectors: DataFrame
    boxes: DataFrame
    widest: list[tuple[int, float, float]]
    near: dict[float, DataFrame] = field(default_factory=dict)


def boxes(vectors: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """The corners ``low`` and ``high`` of the box around the vectors of each ``by``."""
    return vectors.groupBy(by).agg(F.array(*[F.min(c) for c in cols]).alias("low"), F.array(*[F.max(c) for c in cols]).alias("high"))


def along_curve(places: Sequence[Column]) -> Column:
    """Place on the curve: for each halving, from the first on, the side that each column lies on, as one string of bits."""

    @F.pandas_udf("binary")
    def curve(*places: pd.Series) -> pd.Series:
        levels = np.arange(LEVELS - 1, -1, -1)
        sides = np.column_stack([p.to_numpy(np.int64) for p in places])[:, None, :] >> levels[:, None] & 1
        bits = np.packbits(sides.reshape(-1, LEVELS * len(places)).astype("uint8"), axis=1)
        return pd.Series([row.tobytes() for row in bits], dtype=object)

    return curve(*places)


def index_points(df: DataFrame, id_col: str, cols: Sequence[str], block_size: int = 2048) -> Points:
    """Index the rows of ``df``; ``vectors`` has the smallest ``id`` and the number ``n`` of the rows merged."""
    shared_dir(df.sparkSession)
    cols = list(cols)
    # adding 0.0 turns -0.0 into 0.0
    rows = df.select(F.col(id_col).alias("id"), *[(F.col(c).cast("double") + 0.0).alias(c) for c in cols]).checkpoint()
    seen = rows.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(cols) for n, f in (("a", F.min), ("z", F.max), ("s", F.stddev_pop))]).first()
    spans = [(seen[f"a{i}"] or 0.0, (seen[f"z{i}"] or 0.0) - (seen[f"a{i}"] or 0.0)) for i in range(len(cols))]
    vectors = rows.groupBy(*cols).agg(F.min("id").alias("id"), F.count("*").alias("n"))
    places = [F.floor((F.col(c) - low) * ((2**LEVELS - 1) / span)) if span else F.lit(0) for c, (low, span) in zip(cols, spans)]
    placed = global_position(vectors.withColumn("curve", along_curve([p.cast("int") for p in places])), ["curve", "id"]).drop("curve")
    placed = placed.withColumn("block", F.floor(F.col("position") / block_size)).drop("position").checkpoint()
    widest = sorted(range(len(cols)), key=lambda i: -(seen[f"s{i}"] or 0.0))[:2]
    return Points(rows, placed, boxes(placed, cols, "block").checkpoint(), [(i, *spans[i]) for i in widest])


def gap(low: Column, high: Column, other: str) -> Column:
    """Squared distance between a box and the box in the columns ``<other>_low`` and ``<other>_high``."""
    apart = F.zip_with(F.zip_with(f"{other}_low", high, lambda a, b: a - b), F.zip_with(low, f"{other}_high", lambda a, b: a - b),
                       lambda a, b: F.greatest(a, b, F.lit(0.0)))
    return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x)


def near_blocks(points: Points, eps: float) -> DataFrame:
    """Pairs ``q, r`` of blocks whose boxes are at most ``eps`` apart, both ways round, with the boxes; found once for each ``eps``."""
    if eps not in points.near:
        points.near[eps] = near_boxes(points, points.boxes, points.boxes, eps).checkpoint()
    return points.near[eps]


def near_boxes(points: Points, queries: DataFrame, refs: DataFrame, eps: float) -> DataFrame:
    """Pairs of two tables of boxes that are at most ``eps`` apart."""
    def cells(reach: float) -> list[Column]:
        found = []
        for i, start, span in points.widest:
            side = max(eps, span / CELLS) or 1.0
            found.append(F.explode(F.sequence(F.floor((F.col("low")[i] - start - reach) / side), F.floor((F.col("high")[i] - start + reach) / side))))
        return found

    def side(boxes: DataFrame, name: str, reach: float) -> DataFrame:
        found = boxes.select(F.col("block").alias(name), F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high"), "low", "high")
        for i, cell in enumerate(cells(reach)):
            found = found.withColumn(f"cell{i}", cell)
        return found.drop("low", "high")

    reach = eps * (1 + 1e-9)
    pairs = side(queries, "q", reach).join(side(refs, "r", 0.0), [f"cell{i}" for i in range(len(points.widest))])
    near = gap(F.col("q_low"), F.col("q_high"), "r") <= reach * reach
    return pairs.filter(near).select("q", "r", "q_low", "q_high", "r_low", "r_high").dropDuplicates(["q", "r"])


def meet_some(points: Points, queries: DataFrame, refs: DataFrame, cols: Sequence[str], eps: float,
              fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, block_size: int = 2048) -> DataFrame:
    """:func:`meet_near` for selected vectors, which are first gathered in full blocks in the order of the index."""
    def gathered(rows: DataFrame) -> DataFrame:
        placed = global_position(rows, ["block", "id"])
        return placed.withColumn("block", F.floor(F.col("position") / block_size)).drop("position").checkpoint()

    q = gathered(queries)
    r = q if refs is queries else gathered(refs)
    pairs = near_boxes(points, boxes(q, cols, "block"), boxes(r, cols, "block"), eps).checkpoint()
    return meet_near(q, r, pairs, cols, eps, fn, schema)


def meet_near(queries: DataFrame, refs: DataFrame, pairs: DataFrame, cols: Sequence[str], eps: float,
              fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn(query rows, reference rows)`` for each pair of near blocks, with the rows that can reach the other box."""
    def sent(rows: DataFrame, own: str, other: str) -> DataFrame:
        reach = eps * (1 + 1e-9)

        def reached(block: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
            points, near = block[list(cols)].to_numpy(float), np.zeros((len(block), len(boxes)), dtype=bool)
            for i, (low, high) in enumerate(zip(boxes[f"{other}_low"], boxes[f"{other}_high"])):
                apart = points - np.clip(points, low, high)
                near[:, i] = (apart * apart).sum(1) <= reach * reach
            return block.assign(_met=[boxes[other].to_numpy()[met] for met in near])

        schema = StructType([*rows.schema.fields, StructField("_met", ArrayType(LongType()))])
        # new columns: both sides often derive from one plan
        block = rows.select(*[F.col(c).alias(c) for c in rows.columns]).groupBy("block")
        boxes = pairs.select(*[F.col(c).alias(c) for c in ("q", "r", f"{other}_low", f"{other}_high")]).groupBy(own)
        return block.cogroup(boxes).applyInPandas(reached, schema) \
            .select(F.col("block").alias(own), F.explode("_met").alias(other), *rows.columns)

    return sent(queries, "q", "r").groupBy("q", "r").cogroup(sent(refs, "r", "q").groupBy("q", "r")).applyInPandas(fn, schema)

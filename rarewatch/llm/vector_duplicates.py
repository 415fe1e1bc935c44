"""Groups vectors that are nearly the same, by collisions in many one-dimensional projections.

1. Each vector is projected on random directions and enters the lists of those it stands out in most. Similar
   vectors share several of those lists. The directions grow with the square root of the table, so the lists do too.
2. Each vector also has a sketch: on which side of random planes it lies. Two sketches differ in as many places, on
   average, as the angle between the vectors says, whatever the vectors are. Pairs of a list whose sketches
   differ in too many places are dropped where they meet, before anything is written.
3. A vector that lies within half the wanted angle of a hub joins its ball. All members of a ball are
   linked with each other, so a large group of copies needs one comparison per member.
4. Balls that meet in a list are compared. The angle of two hubs often settles all pairs of members
   at once; otherwise members are compared with the other hub, and only what is still open one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import stored
from rarewatch.llm.graph import components
from rarewatch.sources.tables import read_table

# Directions per square root of the number of vectors, how many a vector is listed in, and how many are held at once.
DIRECTIONS, LISTED, DIRECTION_BLOCK = 8, 12, 4096
# Columns of a sketch, a plane for each of their bits, and the standard deviations above the mean at which too many of them part two vectors.
SKETCH = ["s1", "s2", "s3"]
PLANES, DEVIATIONS = 64 * len(SKETCH), 4
BALL_ROUNDS = 3
# Angles closer to a bound than this are settled by comparing the vectors themselves.
MARGIN = 1e-6


def strongest_projections(vectors: np.ndarray, directions: int) -> np.ndarray:
    """Each vector's most extreme projections: numbers of the directions, odd for negative values."""
    number, value = np.zeros((len(vectors), 0), np.int32), np.zeros((len(vectors), 0), np.float32)
    for start in range(0, directions, DIRECTION_BLOCK):
        block = np.random.default_rng(start).standard_normal((min(DIRECTION_BLOCK, directions - start), vectors.shape[1]), np.float32)
        found = vectors.astype(np.float32) @ (block / np.linalg.norm(block, axis=1, keepdims=True)).T
        best = np.argpartition(-np.abs(found), min(LISTED, found.shape[1]) - 1, axis=1)[:, :LISTED]
        found = np.take_along_axis(found, best, 1)
        number, value = np.hstack([number, (2 * (best + start) + (found < 0)).astype(np.int32)]), np.hstack([value, np.abs(found)])
        best = np.argsort(-value, axis=1)[:, :LISTED]
        number, value = np.take_along_axis(number, best, 1), np.take_along_axis(value, best, 1)
    return number


def sketches(vectors: np.ndarray) -> np.ndarray:
    """The sides of the random planes that each vector lies on, as longs."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], PLANES))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def _units(lists: pa.ListArray, width: int) -> np.ndarray:
    """The vectors at length 1, in double precision; shorter ones count as filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    # Scaling by the largest component first keeps squares within range.
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _centre(vectors: DataFrame, width: int, n: int) -> np.ndarray:
    """The mean of all unit vectors, so that a direction they all share doesn't fill the same lists."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_units(b.column("v"), width).sum(0) for b in batches), np.zeros(width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["at", "total"])

    sums = vectors.select("v").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    return np.array([r.total for r in sorted(sums)]) / n


def _listed(vectors: DataFrame, centre: np.ndarray, directions: int) -> DataFrame:
    """(node, vec_id, v, directions) and a sketch: each vector with the lists that it stands in.

    node numbers the rows in an order that has nothing to do with theirs.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                units = _units(part.column("v"), len(centre))
                node = (np.arange(row, row + len(units), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                row += len(units)
                sides = sketches(units)
                columns = [pa.array(node), part.column("vec_id"), part.column("v"), _array(strongest_projections(units - centre, directions))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sides.T)], ["node", "vec_id", "v", "directions", *SKETCH])

    held = f"node long, vec_id long, v {vectors.schema['v'].dataType.simpleString()}, directions array<int>"
    return vectors.mapInArrow(project, ", ".join([held, *[f"{s} long" for s in SKETCH]]))


def _with_units(rows: DataFrame, width: int) -> DataFrame:
    """The rows with their vector v replaced by unit, the same at length 1."""
    kept = [c for c in rows.columns if c != "v"]

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], _array(_units(batch.column("v"), width))], [*kept, "unit"])

    types = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept]
    return rows.select(*kept, "v").mapInArrow(scale, ", ".join([*types, "unit array<double>"]))


def _angle(a: Column, b: Column) -> Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return F.acos(F.greatest(F.least(dot, F.lit(1.0)), F.lit(-1.0)))


def _maybe_within(a: str, b: str, angle: Column) -> Column:
    """Whether the sketches of a and b leave them a chance to lie within the angle."""
    parted = sum(F.bit_count(F.col(f"{a}{s}").bitwiseXOR(F.col(f"{b}{s}"))) for s in SKETCH)
    share = F.least(angle / math.pi, F.lit(1.0))
    return parted <= PLANES * share + DEVIATIONS * F.sqrt(PLANES * share * (1 - share))


def _balls(rows: DataFrame, width: int, angle: float) -> DataFrame:
    """(node, ball, away): hub and angle from it of the vectors in a ball with others, the hubs themselves included.

    The hub of a list is its member with the smallest number. A vector tries the hub that it meets in most lists.
    """
    parts, left = [], rows.select("node", *SKETCH, "directions")
    for _ in range(BALL_ROUNDS):
        entries = left.select("node", *SKETCH, F.explode("directions").alias("direction"))
        hubs = stored(entries.groupBy("direction").agg(F.min(F.struct("node", *SKETCH)).alias("hub")), "list-hubs")
        hubs = hubs.select("direction", F.col("hub.node").alias("ball"), *[F.col(f"hub.{s}").alias(f"hub_{s}") for s in SKETCH])
        met = entries.join(hubs, "direction").where((F.col("node") != F.col("ball")) & _maybe_within("", "hub_", F.lit(angle / 2)))
        tried = stored(met.groupBy("node", "ball").agg(F.count("*").alias("n")).groupBy("node").agg(F.max_by("ball", "n").alias("ball")), "tried-hubs")
        hub = _with_units(rows.select("node", "v").join(tried.select(F.col("ball").alias("node")).distinct(), "node"), width)
        near = _with_units(rows.select("node", "v").join(tried, "node"), width).join(hub.select(F.col("node").alias("ball"), F.col("unit").alias("hub")), "ball")
        near = stored(near.select("node", "ball", _angle(F.col("unit"), F.col("hub")).alias("away")).where(F.col("away") <= angle / 2 - MARGIN), "near-hubs")
        # A hub that joins another one takes no members itself.
        joined = near.join(near.select(F.col("node").alias("ball")), "ball", "left_anti").select("node", "ball", "away")
        own = joined.select(F.col("ball").alias("node"), "ball", F.lit(0.0).alias("away")).distinct()
        parts.append(stored(joined.unionByName(own), "balls"))
        left = left.join(parts[-1], "node", "left_anti")
    return reduce(DataFrame.unionByName, parts)


def _colliding(rows: DataFrame, placed: DataFrame, angle: float) -> DataFrame:
    """(a, b): balls that meet in a list and may hold vectors within the angle. A vector without a ball is its own."""
    entries = lambda t: t.select("ball", "radius", *SKETCH, F.explode("directions").alias("direction"))
    single = rows.join(placed, "node", "left_anti").withColumns({"ball": F.col("node"), "radius": F.lit(0.0)})
    hubs = placed.groupBy("ball").agg(F.max("away").alias("radius")).join(rows.select(F.col("node").alias("ball"), *SKETCH), "ball")
    shared = rows.select("node", "directions").join(placed.select("node", "ball"), "node").join(hubs, "ball")
    lists = entries(single).unionByName(entries(shared).distinct())
    a, b = lists.alias("a"), lists.alias("b")
    close = _maybe_within("a.", "b.", angle + F.col("a.radius") + F.col("b.radius"))
    met = a.join(b, (F.col("a.direction") == F.col("b.direction")) & (F.col("a.ball") < F.col("b.ball")) & close)
    return met.select(F.col("a.ball").alias("a"), F.col("b.ball").alias("b")).distinct()


def _links(pairs: DataFrame, members: DataFrame, balls: DataFrame, angle: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links between balls as (ball, n), n more for each member, and (node, n); and the pairs (a, b) of linked balls."""
    side = lambda k: balls.select(F.col("ball").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("hub", "size", "radius")])
    spread = F.col("radius_a") + F.col("radius_b")
    judged = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("apart", _angle(F.col("hub_a"), F.col("hub_b")))
    judged = stored(judged.where(F.col("apart") - spread <= angle + MARGIN).select("a", "b", "size_a", "size_b", (F.col("apart") + spread <= angle - MARGIN).alias("whole")), "ball-pairs")
    whole, open_pairs = judged.where("whole"), judged.where("NOT whole").select("a", "b")
    # Members of a against the other ball's hub.
    first = members.select(F.col("ball").alias("a"), F.col("node").alias("node_a"), F.col("unit").alias("unit_a"))
    half = open_pairs.join(first, "a").join(side("b"), "b").withColumn("apart", _angle(F.col("unit_a"), F.col("hub_b")))
    half = half.where(F.col("apart") - F.col("radius_b") <= angle + MARGIN)
    half = stored(half.select("a", "b", "node_a", "size_b", (F.col("apart") + F.col("radius_b") <= angle - MARGIN).alias("whole")), "member-balls")
    # What is still open, one by one.
    second = members.select(F.col("ball").alias("b"), F.col("node").alias("node_b"), F.col("unit").alias("unit_b"))
    single = half.where("NOT whole").select("a", "b", "node_a").join(first.drop("a"), "node_a").join(second, "b")
    dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    single = stored(single.where(dot >= math.cos(angle)).select("a", "b", "node_a", "node_b"), "member-pairs")
    by_ball = whole.select(F.col("a").alias("ball"), F.col("size_b").alias("n")).unionByName(whole.select(F.col("b").alias("ball"), F.col("size_a").alias("n")))
    by_ball = by_ball.unionByName(half.where("whole").select(F.col("b").alias("ball"), F.lit(1).cast("long").alias("n")))
    by_node = half.where("whole").select(F.col("node_a").alias("node"), F.col("size_b").alias("n"))
    for k in ("node_a", "node_b"):
        by_node = by_node.unionByName(single.select(F.col(k).alias("node"), F.lit(1).cast("long").alias("n")))
    edges = whole.select("a", "b").unionByName(half.where("whole").select("a", "b")).unionByName(single.select("a", "b")).distinct()
    return by_ball.groupBy("ball").agg(F.sum("n").alias("of_ball")), by_node.groupBy("node").agg(F.sum("n").alias("of_node")), edges


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", value: str = "embedding") -> DataFrame:
    """Per input row: vec_id, n_links (other rows linked directly), component_id (smallest vec_id that links reach) and kept.

    A vector that is null, empty or zero, or holds a null or non-finite component, is linked with nothing.
    Repeated rows are linked with each other. A row without an id can link others; if a whole group has
    none, its component_id is null and all of it is kept. No pair below the cosine is linked. Pairs right at it
    may be missed, fewer the more similar they are.
    """
    single = vectors.schema[value].dataType.elementType.simpleString() == "float"
    v = F.col(value) if single else F.transform(value, lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), v.alias("v"))
    usable = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = rows.where("usable").agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    if not size.n:
        return alone
    angle, rows = math.acos(cosine), rows.where("usable").select("vec_id", "v")
    rows = stored(_listed(rows, _centre(rows, size.width, size.n), math.ceil(DIRECTIONS * math.sqrt(size.n))), "listed-vectors")
    placed = _balls(rows, size.width, angle)
    pairs = stored(_colliding(rows, placed, angle), "colliding-balls")

    # Only balls that met another one are compared further.
    met = stored(pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct(), "met-balls")
    alike = placed.join(met, "ball", "left_semi").select("node", "ball", "away")
    alike = alike.unionByName(met.join(placed, "ball", "left_anti").select(F.col("ball").alias("node"), "ball", F.lit(0.0).alias("away")))
    members = stored(_with_units(rows.select("node", "v").join(alike, "node"), size.width), "members")
    balls = members.groupBy("ball").agg(F.count("*").alias("size"), F.max("away").alias("radius"))
    balls = balls.join(members.where("node = ball").select("ball", F.col("unit").alias("hub")), "ball")
    of_ball, of_node, edges = _links(pairs, members, balls, angle)

    parts = components(edges).select(F.col("node").alias("ball"), "component")
    linked = placed.select("node", "ball").unionByName(parts.join(placed, "ball", "left_anti").select(F.col("ball").alias("node"), "ball"))
    linked = linked.join(rows.select("node", "vec_id"), "node").join(parts, "ball", "left").withColumn("component", F.coalesce("component", "ball"))
    linked = stored(linked, "linked")
    least = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    sizes = linked.groupBy("ball").agg((F.count("*") - 1).alias("in_ball"))
    shared = linked.join(least, "component").join(sizes, "ball").join(of_ball, "ball", "left").join(of_node, "node", "left")
    n_links = F.col("in_ball") + F.coalesce("of_ball", F.lit(0)) + F.coalesce("of_node", F.lit(0))
    linked = stored(shared.select("node", n_links.alias("n_links"), "component_id"), "groups")
    out = rows.select("node", "vec_id").join(linked, "node", "left")
    out = out.withColumn("component_id", F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", kept.alias("kept")).unionByName(alone)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal vectors that each stored one belongs to."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))

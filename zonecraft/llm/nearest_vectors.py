"""Exact search for the highest inner products with an M-tree.

One more coordinate, which gives all stored vectors the same length, turns the
highest inner product into the smallest Euclidean distance. The tree has a root
of pivots with covering radii and, below each pivot, pages of vectors sorted
by their distance to it. A search is best-first in two steps: the page nearest
to a query sets a first bound; then only pivots whose ball reaches within
the bound are visited, and of their pages only the entries whose stored distance
to the pivot allows, by the triangle inequality, to be near enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored

SCALE = 64
NEIGHBOURS = 20
QUERY_EVERY = 20
PAGE_ROWS = 4096
PAGE_QUERIES = 16384
MAX_PIVOTS = 1024
PAGE = ["pivot", "page", "part"]
# Bounds are widened by this share, so that rounding never excludes an entry.
SLACK = 1e-9


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(64 x); repeated rows count once.

    Rows without an id and vectors that are null, empty or hold null or non-finite components are left out.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    vector = F.transform(numbers, lambda x: F.floor(x * SCALE).cast("double"))
    return embeddings.where(usable).select("vec_id", vector.alias("vector")).distinct()


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Root:
    """The pivots, the longest length squared of any stored vector, and each pivot's covering radius."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.pivots, self.longest = pivots, longest
        self.extra = self._extra(pivots)
        self.radii = np.zeros(len(pivots))

    def _extra(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From stored vectors to all pivots."""
        products = vectors @ self.pivots.T + np.outer(self._extra(vectors), self.extra)
        return np.sqrt(np.maximum(2 * (self.longest - products), 0))

    def query_distances(self, queries: np.ndarray) -> np.ndarray:
        """From queries, whose added coordinate is 0, to all pivots."""
        return np.sqrt(np.maximum((queries**2).sum(1)[:, None] + self.longest - 2 * queries @ self.pivots.T, 0))

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The distance within which every vector with at least these scores lies."""
        return np.sqrt(np.maximum((queries**2).sum(1) + self.longest - 2 * scores, 0)) * (1 + SLACK) + SLACK * np.sqrt(self.longest + 1)


def _build(vectors: DataFrame) -> tuple[DataFrame, Root, dict[int, int]]:
    """Entries with pivot and distance, the root, and the number of pages below each pivot.

    Pivots are the vectors with the lowest hash of their id, one for every ``PAGE_ROWS`` rows and at most ``MAX_PIVOTS``.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    total, longest = vectors.agg(F.count("*"), F.max(squares)).first()
    wanted = min(max(-(-total // PAGE_ROWS), 1), MAX_PIVOTS)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(wanted).collect()
    root = Root(np.array([r["vector"] for r in sample]), longest)

    @F.arrow_udf("struct<pivot: int, distance: double>")
    def nearest(column: pa.Array) -> pa.Array:
        distances = root.distances(_matrix(column, root.pivots.shape[1]))
        pivot = distances.argmin(1)
        return pa.StructArray.from_arrays(
            [pa.array(pivot.astype(np.int32)), pa.array(distances[np.arange(len(pivot)), pivot])], ["pivot", "distance"]
        )

    entries = stored(vectors.withColumn("at", nearest("vector")).select("vec_id", "vector", "at.*"), "vectors")
    pages = {}
    for r in entries.groupBy("pivot").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        pages[r["pivot"]], root.radii[r["pivot"]] = -(-r["n"] // PAGE_ROWS), r["radius"]
    return entries, root, pages


def _number(column: str, numbers: dict[int, int]) -> F.Column:
    """The number that a small table gives for a column's value."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), F.col(column))


def _search(queries: DataFrame, entries: DataFrame, root: Root, pages: dict[int, int], k: int) -> DataFrame:
    """The best ``k`` of every page a query visits; ``queries`` has ``query_id``, ``query``, ``bound``, ``pivot`` and ``page``."""
    queries = stored(queries, "visits")
    parts = {r["pivot"]: -(-r["n"] // PAGE_QUERIES) for r in queries.groupBy("pivot", "page").count().groupBy("pivot").agg(F.max("count").alias("n")).collect()}
    if not parts:
        return queries.select("query_id", F.col("query_id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), _number("pivot", parts)).cast("int"))
    held = entries.where(F.col("pivot").isin(list(parts)))
    held = held.withColumn("page", F.pmod(F.xxhash64("vec_id"), _number("pivot", pages)).cast("int"))
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0), _number("pivot", parts) - 1)))

    def page(asked: pa.Table, page: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(page):
            page = page.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
            width = root.pivots.shape[1]
            vectors, ids = _matrix(page["vector"], width), page["vec_id"].to_numpy()
            distance = page["distance"].to_numpy()
            questions, bound = _matrix(asked["query"], width), asked["bound"].to_numpy()
            to_pivot = root.query_distances(questions)[:, asked["pivot"][0].as_py()]
            reach = np.where(np.isfinite(bound), root.reach(questions, np.where(np.isfinite(bound), bound, 0)), np.inf)
            first, last = np.searchsorted(distance, to_pivot - reach), np.searchsorted(distance, to_pivot + reach, side="right")
            for q, own, a, b, least in zip(questions, asked["query_id"].to_pylist(), first, last, bound):
                score = vectors[a:b] @ q
                good = np.flatnonzero((score >= least) & (ids[a:b] != own))
                good = good[np.lexsort((ids[a:b][good], -score[good]))[:k]]
                found.append((np.full(len(good), own), ids[a:b][good], score[good].astype(np.int64)))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return queries.groupBy(PAGE).cogroup(held.groupBy(PAGE)).applyInArrow(page, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(embeddings: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` highest inner products.

    Queries are the rows for which the column ``is_query`` holds. Each is compared with every other row;
    vectors of another length than most (the greater in a tie) take no part. Equal scores go to the smaller ``vec_id``, and a query gets fewer than ``k`` rows only
    if there are fewer others.
    """
    vectors = stored(whole_vectors(embeddings), "whole-vectors")
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).take(2)
    if len(lengths) > 1:
        vectors = vectors.where(F.size("vector") == lengths[0]["size"])
    if not lengths:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    entries, root, pages = _build(vectors)
    queries = entries.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "pivot")
    one_page = F.pmod(F.xxhash64("query_id"), _number("pivot", pages)).cast("int")
    near = stored(_best(_search(queries.withColumns({"bound": F.lit(float("-inf")), "page": one_page}), entries, root, pages, k), k), "near")
    bounds = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))

    @F.arrow_udf("array<int>")
    def in_reach(column: pa.Array, bound: pa.Array) -> pa.Array:
        questions, bound = _matrix(column, root.pivots.shape[1]), bound.to_numpy(zero_copy_only=False)
        known = np.isfinite(bound)
        reach = np.where(known, root.reach(questions, np.where(known, bound, 0)), np.inf)
        hit = root.query_distances(questions) - root.radii <= reach[:, None]
        hit[:, [p for p in range(hit.shape[1]) if p not in pages]] = False
        ends = np.concatenate([[0], np.cumsum(hit.sum(1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(hit)[1].astype(np.int32)))

    bounded = queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    visits = (
        bounded.withColumnRenamed("pivot", "own")
        .withColumn("home", F.pmod(F.xxhash64("query_id"), _number("own", pages)).cast("int"))
        .withColumn("pivot", F.explode(in_reach("query", "bound")))
        .withColumn("page", F.explode(F.sequence(F.lit(0), _number("pivot", pages) - 1)))
        .where((F.col("pivot") != F.col("own")) | (F.col("page") != F.col("home")))
        .select("query_id", "query", "bound", "pivot", "page")
    )
    found = near.select("query_id", "vec_id", "score").unionByName(_search(visits, entries, root, pages, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def document_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth embedding."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return highest_products(embeddings, F.col("vec_id") % QUERY_EVERY == 0)

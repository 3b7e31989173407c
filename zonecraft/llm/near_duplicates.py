"""Group near-duplicate texts with dart MinHash signatures and banded joins.

A text is the set of its runs of five words, each a region of unit weight.
Hashed darts fall into the regions over time; each dart carries a coordinate,
and the earliest dart per coordinate is the signature. Two texts agree in a
coordinate with a probability equal to their Jaccard similarity. Only darts up
to a time that depends on the set's size are thrown, about as many for a long
text as for a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from .chunks import gather, slices
from .components import components
from .storage import stored
from .words import SLICE_BYTES, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 << 20
EMPTY = np.uint64(2**64 - 1)
SIGNATURE = StructType().add("content", BinaryType()).add("bands", ArrayType(LongType())).add("runs", BinaryType())


def dart_signatures(elements: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values per set; set k holds ``elements[bounds[k]:bounds[k + 1]]``.

    Repeated elements throw the same darts and so count once. An element of
    whole-number weight w is passed as w different elements, one per unit of
    its region. Empty sets keep the value ``EMPTY``.
    """
    sizes = np.diff(bounds)
    signature = np.full((len(sizes), coordinates), EMPTY)
    until = coordinates * (np.log(coordinates) + 3) / np.maximum(sizes, 1)
    open_ = np.flatnonzero(sizes)
    while len(open_):
        element = gather(elements, bounds[open_], sizes[open_])
        owner = np.repeat(open_, sizes[open_])
        time, state = np.zeros(len(element)), element
        while len(element):
            state = mix(state + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
            on = time <= until[owner]
            element, owner, time, state = element[on], owner[on], time[on], state[on]
            dart = mix(state)
            value = ((time * 2.0**18).astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
            at = owner * coordinates + ((dart & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(signature.reshape(-1), at, value)
        # A coordinate that no dart has reached yet needs a longer time.
        open_ = open_[(signature[open_] == EMPTY).any(1)]
        until[open_] *= 2
    return signature


def _distinct(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 32-bit hashes of each set, ascending, and how many there are."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((owner << np.uint64(32)) | (elements >> np.uint64(32)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys.astype(np.uint32), np.diff(np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(32)))


def _describe(texts: pa.Array) -> pa.Array:
    found, bounds = shingles(texts, SHINGLE_WORDS)
    signature = dart_signatures(found, bounds, BANDS * ROWS)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands + signature.reshape(-1, BANDS, ROWS)[:, :, row])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    runs, counts = _distinct(found, bounds)
    # Texts with the same runs of words, each as often, have the same two sums.
    sums = [np.append(np.cumsum(mix(found + np.uint64(k)), dtype=np.uint64), np.uint64(0)) for k in (1, 2)]
    content = np.stack([s[bounds[1:] - 1] - s[bounds[:-1] - 1] for s in sums], 1)
    some = np.diff(bounds) > 0
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64)))
    hashes = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends * 4), pa.py_buffer(runs)])
    contents = pa.array([c.tobytes() for c in content], pa.binary())
    return pa.StructArray.from_arrays([contents, lists, hashes], ["content", "bands", "runs"], mask=pa.array(~some))


@F.arrow_udf(SIGNATURE)
def signature_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Content hash, band keys and hashed runs of words of each whole text; null for a text without words."""
    for batch in batches:
        yield from map(_describe, slices(batch, SLICE_BYTES))


@F.arrow_udf(DoubleType())
def similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """Jaccard similarity of two texts, counted from all their hashed runs of words."""
    found = []
    for a, b in zip(one, other):
        both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint32) for s in (a, b)])
        both.sort()
        again = int((both[1:] == both[:-1]).sum())
        found.append(again / max(len(both) - again, 1))
    return pa.array(found, pa.float64())


def _links(block: pa.Table, threshold: float) -> pa.Table:
    """Pairs of roots that a similar pair of texts joins, one text marked ``outer`` and one not; no more than join them all."""
    outer = block["outer"].to_numpy()
    roots = block["root"].to_pylist()
    runs = [np.frombuffer(r.as_buffer(), np.uint32) for r in block["runs"]]
    inner = np.flatnonzero(~outer)
    sizes = np.array([len(runs[k]) for k in inner], np.int64)
    values = np.concatenate([np.zeros(0, np.uint32), *(runs[k] for k in inner)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(inner)), sizes)[order]
    above = {r: r for r in roots}

    def top(root: int) -> int:
        while above[root] != root:
            above[root] = root = above[above[root]]
        return root

    links = []
    for k in np.flatnonzero(outer):
        first, last = (np.searchsorted(values, runs[k], side=s) for s in ("left", "right"))
        shared = np.bincount(gather(owner, first, last - first), minlength=len(inner))
        for near in inner[shared / (sizes + len(runs[k]) - shared) >= threshold]:
            low, high = sorted((top(roots[k]), top(roots[near])))
            if low != high:
                above[high] = low
                links.append((low, high))
    return pa.table({name: pa.array([link[k] for link in links], block["root"].type) for k, name in enumerate("ab")})


def missing_links(members: DataFrame, roots: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``roots`` to be joined, from all pairs of texts that share a band and are not connected yet.

    In each band the texts outside its largest component are compared with all
    others. Both sides are dealt into blocks, so that a large band becomes many
    tasks, and only links leave a block.
    """
    placed = members.join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id"))
    placed = stored(placed.select("doc_id", "size", "root", F.explode("bands").alias("band")), "placed")
    weight = F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("size") / BLOCK_BYTES)
    parts = placed.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum(weight).alias("blocks"))
    bands = parts.groupBy("band").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"),
        F.ceil(F.sum("blocks")).alias("columns"),
        F.ceil(F.sum("blocks") - F.max_by("blocks", F.struct("n", "root"))).alias("lines"),
        F.sum("n").alias("n"),
        F.count("*").alias("parts"),
    )
    # The two texts of a band of two have been compared already.
    bands = stored(bands.where("parts > 1 and n > 2").drop("n", "parts"), "open-bands")
    dealt = placed.join(bands, "band").withColumn("spot", F.xxhash64("doc_id", "band"))
    sides = [
        dealt.where("root != main").selectExpr("*", "true AS outer", "pmod(spot, lines) AS line", "explode(sequence(0, columns - 1)) AS column"),
        dealt.selectExpr("*", "false AS outer", "explode(sequence(0, lines - 1)) AS line", "pmod(spot, columns) AS column"),
    ]
    sides = [s.select("doc_id", "root", "band", "outer", "line", "column") for s in sides]
    blocks = sides[0].unionByName(sides[1]).join(runs, "doc_id").select("root", "outer", "runs", "band", "line", "column")
    kind = members.schema["doc_id"].dataType
    return blocks.groupBy("band", "line", "column").applyInArrow(lambda block: _links(block, threshold), StructType().add("a", kind).add("b", kind))


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` of its group, for every document.

    Texts with a similarity of ``threshold`` or more are linked, and groups are
    the connected texts. Texts that agree in all their runs of words are first
    reduced to one. Texts that share a band are compared, in two steps: first each
    with two leaders of the band, a random one and the one that shares bands with the
    most texts, as the original of many edited copies does; then all pairs that this
    has not connected. Texts without words, and null texts, form no groups.
    """
    signed = stored(docs.select("doc_id", signature_of(F.col("text")).alias("s")).select("doc_id", "s.*"), "signatures")
    worded = signed.where(F.col("content").isNotNull() & F.col("doc_id").isNotNull())
    texts = worded.groupBy("content").agg(F.min_by(F.struct("doc_id", "bands", F.length("runs").alias("size")), "doc_id").alias("t"))
    texts = stored(texts.select("content", "t.*"), "distinct-texts")
    banded = texts.select("doc_id", "size", F.explode("bands").alias("band"))
    # What is joined by band is stored before, so that Spark can split a large band over several tasks.
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = banded.join(shared, "band").groupBy("doc_id", "size").agg(F.sum("n").alias("crowd"), F.collect_list("band").alias("bands"))
    members = stored(members, "members")
    banded = members.select("doc_id", "crowd", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(
        F.min_by("doc_id", F.xxhash64("band", "doc_id")).alias("random"), F.max_by("doc_id", F.struct("crowd", "doc_id")).alias("central")
    )
    leaders = stored(leaders.select("band", F.explode(F.array_distinct(F.array("random", "central"))).alias("leader")), "leaders")
    pairs = banded.join(leaders, "band").where("doc_id != leader")
    pairs = pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    runs = worded.select("doc_id", "runs")
    compared = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    roots = components(compared.where(similarity("runs_a", "runs_b") >= threshold).select("a", "b"))
    joined = components(missing_links(members, roots, runs, threshold)).toDF("root", "top")
    groups = texts.select("content", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left")
    groups = groups.select("content", F.coalesce("root", "doc_id").alias("root")).join(joined, "root", "left")
    groups = groups.select("content", F.coalesce("top", "root").alias("group_id"))
    found = signed.select("doc_id", "content").join(groups, "content", "left")
    return found.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group left, the one with the smallest ``doc_id``."""
    removed = near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id")
    return docs.join(removed, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

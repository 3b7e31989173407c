"""Remove passages of consecutive words that occur more than once in a corpus.

The search goes level by level. First come runs of half the wanted length:
every window of the wanted length is represented by the half-length run in it
with the lowest hash, and only windows whose run occurs again are extended to
twice that length. Neighbouring windows with the same representative form one
stretch of words, which is handled as one row. Stretches that occur again as a
whole are settled; what is left, at the borders of copied passages, is
compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import ASCII_SPACE, gather, slices, text_bytes
from .storage import stored
from .words import SLICE_BYTES, RangeHash, word_hashes

PASSAGE_WORDS = 35
CUT_ROWS = 500
POSITION_BITS = np.uint64(28)


def _lowest_run(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest value among ``width`` consecutive ones, the first if several, for each start."""
    place = np.arange(len(values), dtype=np.uint64)
    low = ((values >> POSITION_BITS) << POSITION_BITS) | (place & ((np.uint64(1) << POSITION_BITS) - np.uint64(1)))
    done = 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[: len(low) - step], low[step:])
        done += step
    start = np.arange(len(low))
    return start + ((low.astype(np.int64) - start) & ((1 << int(POSITION_BITS)) - 1))


def _stretches(texts: pa.Array, size: int) -> pa.Array:
    words, bounds = word_hashes(texts)
    half = (size + 1) // 2
    windows = np.maximum(np.diff(bounds) - size + 1, 0)
    ends = np.zeros(len(texts) + 1, np.int32)
    empty = np.zeros(0, np.int64)
    run = whole = begin = length = empty
    if windows.any():
        ranges = RangeHash(words)
        first = np.arange(len(words) - half + 1)
        halves = ranges(first, first + half)
        chosen = _lowest_run(halves, size - half + 1)
        at = gather(np.arange(len(words)), bounds[:-1], windows)
        owner = np.repeat(np.arange(len(texts)), windows)
        new = np.append(True, (chosen[at[1:]] != chosen[at[:-1]]) | (owner[1:] != owner[:-1]))
        start, length = at[new], np.diff(np.append(np.flatnonzero(new), len(at)))
        run, whole = halves[chosen[start]].view(np.int64), ranges(start, start + length + size - 1).view(np.int64)
        begin = start - bounds[owner[new]]
        ends[1:] = np.cumsum(np.bincount(owner[new], minlength=len(texts)))
    columns = [pa.array(run, pa.int64()), pa.array(whole, pa.int64()), pa.array(begin, pa.int32()), pa.array(length, pa.int32())]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["run", "whole", "start", "length"]))


def stretches(text: Column, size: int) -> Column:
    """The stretches of each whole text: ``run`` and ``whole`` hashes, ``start`` word and ``length`` in windows."""

    @F.arrow_udf("array<struct<run: bigint, whole: bigint, start: int, length: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (_stretches(texts, size) for texts in slices(batch, SLICE_BYTES))

    return find(text)


def window_hashes(text: Column, spans: Column, size: int) -> Column:
    """``(start, hash, check)`` of every window in the given stretches of each text."""

    @F.arrow_udf("array<struct<start: int, hash: bigint, check: bigint>>")
    def find(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, wanted in zip(texts, spans):
            words, _ = word_hashes(pa.array([text.as_py()], pa.string()))
            at = np.concatenate([np.arange(s["start"], s["start"] + s["length"]) for s in wanted.as_py()])
            one, other = RangeHash(words)(at, at + size), RangeHash(words ^ np.uint64(0x5555555555555555))(at, at + size)
            rows.append((at, one, other))
        ends = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])]).astype(np.int32)
        starts, one, other = (np.concatenate([np.zeros(0, k), *c]) for k, c in zip((np.int64, np.uint64, np.uint64), zip(*rows)))
        columns = [pa.array(starts.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(other.view(np.int64))]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["start", "hash", "check"]))

    return find(text, spans)


def repeated_spans(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Per document with any, the ``spans`` of windows that occur again: first ``start`` and ``length`` in windows."""
    found = docs.select("doc_id", F.inline(stretches(F.col("text"), size)))
    # Counts are stored before they are joined, so that Spark can split a frequent run over several tasks.
    again = stored(found.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    candidates = stored(found.join(again, "run"), "stretches")
    kinds = stored(
        candidates.groupBy("run", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "length")).alias("one")),
        "distinct-stretches",
    )
    settled = candidates.join(kinds.where("n > 1").select("run", "whole"), ["run", "whole"]).select("doc_id", "start", "length")

    # Where one run lies in different stretches, some of their windows may still be the same.
    mixed = kinds.groupBy("run").agg(F.count("*").alias("k")).where("k > 1").select("run")
    open_ = kinds.join(mixed, "run").groupBy("one.doc_id").agg(F.collect_list(F.struct("one.start", "one.length", "n")).alias("wanted"))
    windows = stored(
        docs.join(open_, "doc_id").select("doc_id", F.inline(window_hashes(F.col("text"), F.col("wanted"), size))), "windows"
    )
    twice = stored(windows.groupBy("hash", "check").count().where("count > 1").select("hash", "check"), "repeated-windows")
    single = windows.join(twice, ["hash", "check"]).select("doc_id", "start", F.lit(1).alias("length"))
    return settled.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def _cut(text: str, spans: list[dict] | None, size: int) -> tuple[str, int, int]:
    array = pa.array([text], pa.string())
    data, _ = text_bytes(array)
    space = ASCII_SPACE[data]
    starts = np.flatnonzero(~space & np.append(True, space[:-1])) if len(data) else np.zeros(0, np.int64)
    if not spans:
        return text, len(starts), 0
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["start"] + s["length"] + size - 1 for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    keep = np.ones(len(data), bool)
    keep[starts[0] :] = np.repeat(~gone, np.diff(np.append(starts, len(data))))
    return data[keep].tobytes().decode(), len(starts), int(gone.sum())


def without_repeats(docs: DataFrame, size: int = PASSAGE_WORDS, counts: bool = True) -> DataFrame:
    """``docs`` with the words of repeated passages cut out of ``text``.

    With ``counts``, ``n_words`` and ``n_removed`` follow, in place of columns of the same names.

    Words lie between ASCII white space. A word goes if any window of ``size``
    words that covers it has the same words as another window, in the same or
    another document; all copies go. The rest of a text stays as it is. A null
    text stays null and has no words. Documents are told apart by ``doc_id``;
    rows that repeat a document entirely count as copies of it.
    """

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for k in range(0, len(texts), CUT_ROWS):
                pairs = zip(texts[k : k + CUT_ROWS], spans[k : k + CUT_ROWS])
                rows = [(None, 0, 0) if t.as_py() is None else _cut(t.as_py(), s.as_py(), size) for t, s in pairs]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))]
                yield pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])

    spans = repeated_spans(docs.select("doc_id", "text"), size).toDF("__id", "__spans")
    joined = docs.join(spans, docs["doc_id"] == spans["__id"], "left").withColumn("__cut", cut("text", "__spans"))
    added = ["n_words", "n_removed"] if counts else []
    kept = [F.col("__cut.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    return joined.select(*kept, *[F.col(f"__cut.{c}") for c in added])


def unique_text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))

"""Find benchmark items inside documents.

Items are short and documents long, so similarity between the two says little;
what counts is containment, the share of an item's five-word runs that a
document holds. Items are partitioned by size, and from the size follows how many
runs may be missing in a document that contains the item. The item's MinHash
signature is one value longer than that: its lowest hashes, of which such a
document therefore holds at least one. For documents that hold one the
containment is counted exactly. Items of fewer than five
words are looked up among the document's runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import slices
from .words import SLICE_BYTES, mix, shingles, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_ITEMS = 50_000
FILTER_BITS = 22


def signature_length(largest: int, containment: float) -> int:
    """How many MinHash values an item with up to ``largest`` distinct runs of words needs.

    A document that contains the item lacks at most a share of 1 - ``containment``
    of its runs. Of any more runs than that it has at least one, in whatever
    order they stand in it, so looking these up finds every such document.
    """
    return int(largest * (1 - containment) + 1e-9) + 1


@dataclass(frozen=True)
class ItemIndex:
    """Signature values with their items, a filter over their leading bits, and the distinct runs of each item.

    ``short`` holds the items of fewer than ``SHINGLE_WORDS`` words: by number of words, their hashes and the items.
    """

    values: np.ndarray
    items: np.ndarray
    possible: np.ndarray
    item_ids: list[int]
    runs: list[np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(items: list[tuple[int, str | None]], containment: float = CONTAINMENT) -> ItemIndex:
    """Index items given as id and text; items without words are never found."""
    texts = pa.array([t or "" for _, t in items], pa.string())
    found, bounds = shingles(texts, SHINGLE_WORDS)
    runs = [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    words, short = np.diff(word_hashes(texts, fold=True)[1]), {}
    for size in range(1, SHINGLE_WORDS):
        if len(own := np.flatnonzero(words == size)):
            value = found[bounds[own]]
            order = np.argsort(value, kind="stable")
            short[size] = value[order], own[order]
    runs = [np.unique(r) for r in runs]
    values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k, r in enumerate(runs):
        if words[k] >= SHINGLE_WORDS:
            # Items are partitioned by size; those of a partition have signatures of one length.
            largest = (1 << len(r).bit_length()) - 1
            low = np.sort(mix(r))[: signature_length(largest, containment)]
            values.append(low)
            owners.append(np.full(len(low), k))
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(values, kind="stable")
    possible = np.zeros(1 << FILTER_BITS, bool)
    possible[(values >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return ItemIndex(values[order], owners[order], possible, [i for i, _ in items], runs, short)


def _matches(texts: pa.Array, index: ItemIndex, containment: float) -> list[list[dict]]:
    found, bounds = shingles(texts, SHINGLE_WORDS)
    value = mix(found)
    hits = np.flatnonzero(index.possible[(value >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
    first, last = (np.searchsorted(index.values, value[hits], side=s) for s in ("left", "right"))
    owner = np.searchsorted(bounds, hits, side="right") - 1
    candidates: dict[int, set[int]] = {}
    for text, a, b in zip(owner.tolist(), first.tolist(), last.tolist()):
        if a < b:
            candidates.setdefault(text, set()).update(index.items[a:b].tolist())
    rows: list[list[dict]] = [[] for _ in range(len(texts))]
    for text, items in candidates.items():
        own = np.unique(found[bounds[text] : bounds[text + 1]])
        for k in sorted(items):
            runs = index.runs[k]
            at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
            share = float((own[at] == runs).mean())
            if share >= containment:
                rows[text].append({"item_id": index.item_ids[k], "containment": share})
    for size, (values, items) in index.short.items():
        found, bounds = shingles(texts, size)
        first, last = (np.searchsorted(values, found, side=s) for s in ("left", "right"))
        hits = np.flatnonzero(first < last)
        owner = np.searchsorted(bounds, hits, side="right") - 1
        for text, a, b in np.unique(np.column_stack([owner, first[hits], last[hits]]), axis=0).tolist():
            rows[text] += [{"item_id": index.item_ids[k], "containment": 1.0} for k in items[a:b].tolist()]
    return rows


def items_in(text: Column, index: ItemIndex, containment: float = CONTAINMENT) -> Column:
    """The indexed items that each whole text contains, as an array of ``item_id`` and ``containment``."""

    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        for batch in batches:
            yield pa.array([row for texts in slices(batch, SLICE_BYTES) for row in _matches(texts, index, containment)], kind)

    return search(text)


def item_blocks(items: DataFrame, block_items: int = BLOCK_ITEMS) -> Iterator[ItemIndex]:
    """Indexes of about ``block_items`` items each that together cover all items, those without an id included."""
    known = items.select("item_id", "text").distinct()
    blocks = max(-(-known.count() // block_items), 1)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield index_items([(r["item_id"], r["text"]) for r in rows])


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

    An item is found if at least ``CONTAINMENT`` of its five-word runs are in the
    document, wherever they stand; words are compared in lower case without
    punctuation. An item of fewer than five words is found if they follow each
    other in the document.
    The items are searched block by block, each block in one pass over ``docs``
    without a shuffle, so a benchmark of any size fits in memory.
    """
    found = None
    for index in item_blocks(items):
        part = docs.select("doc_id", F.inline(items_in(F.col("text"), index)))
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item."""
    for index in item_blocks(items):
        docs = docs.where(F.size(items_in(F.col("text"), index)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contained_items(docs, items)

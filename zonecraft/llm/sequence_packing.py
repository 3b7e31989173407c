"""Pack documents into as few token sequences of a fixed capacity as possible.

Longer documents are cut; every piece then goes whole into one sequence.  Which
pieces share a sequence is found by a grouping genetic algorithm: a candidate
is a whole packing, and a child takes well-filled sequences unchanged from one
parent, keeps the sequences of the other that share no piece with them, and
best-fits the pieces that lost their place.

Pieces are dealt at random into cells of a bounded number of pieces.  Each cell is
bred on several islands, each a row that any task can work on; after every
epoch the best packing of an island moves on to the next one.  A cell whose
packing is as small as its total length allows is finished and breeds no more.
The worst-filled sequence of every cell is then opened and its pieces are packed again
with those of other cells, until one cell is left, so cells cost no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import slices
from .sequence_files import END_ID, ship_tokenizer, word_encoder
from .storage import stored

CAPACITY = 4096


@dataclass(frozen=True)
class Breeding:
    """How much work goes into a cell that is not yet packed as tightly as its total length allows."""

    cell_pieces: int = 8192
    islands: int = 2
    population: int = 4
    children: int = 24
    epochs: int = 2
    seed: int = 1


STATE = "cell long, island int, ids array<long>, lengths array<int>, packings array<array<int>>, used long, fill double"
PLACED = "id long, length long, sequence_id long, offset long, again boolean"


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer sequences than this."""
    return -(-int(lengths.sum()) // capacity)


def best_fit(lengths: np.ndarray, bins: np.ndarray, loose: np.ndarray, n_bins: int, capacity: int) -> int:
    """Put each ``loose`` piece, in the order given, into the fullest bin that has room, or a new one.

    ``bins`` holds each piece's bin and is changed in place; returns the new number of bins.
    """
    free = np.full(n_bins, capacity, np.int64)
    placed = np.ones(len(lengths), bool)
    placed[loose] = False
    np.subtract.at(free, bins[placed], lengths[placed])
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for b, room in enumerate(free.tolist()):
        with_room[room].append(b)
    # bit r is set while some bin has room for exactly r more tokens
    rooms = sum(1 << int(r) for r in np.unique(free))
    for piece, length in zip(loose.tolist(), lengths[loose].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room, n_bins = n_bins, capacity, n_bins + 1
        bins[piece] = b
        room -= length
        if not with_room[room]:
            rooms |= 1 << room
        with_room[room].append(b)
    return n_bins


def _fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Number of bins (fewer is fitter), then how unevenly they are filled: full bins leave room elsewhere."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill), float(np.mean(fill**2))


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The taker's packing with some of the giver's best-filled bins in place of its own.

    ``lengths`` fall, so displaced pieces are best-fitted from the longest on.
    """
    fill = np.bincount(giver, lengths)
    good = np.argsort(-(fill + rng.random(len(fill)) * capacity / 64))
    chosen = np.zeros(len(fill), bool)
    chosen[good[: rng.integers(1, max(2, len(good) // 3))]] = True
    injected = chosen[giver]
    broken = np.zeros(int(taker.max()) + 1, bool)
    broken[taker[injected]] = True
    # The least filled bin is always opened, which is the only way to save one.
    broken[np.argmin(np.bincount(taker, lengths))] = True
    child = np.where(injected, giver, taker + len(fill))
    loose = np.flatnonzero(~injected & broken[taker])
    settled = np.ones(len(child), bool)
    settled[loose] = False
    used, places = np.unique(child[settled], return_inverse=True)
    child[settled] = places
    best_fit(lengths, child, loose, len(used), capacity)
    return child


def breed(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, how: Breeding, rng: np.random.Generator) -> list[np.ndarray]:
    """The fittest packings after one epoch, best first."""
    if packings and int(packings[0].max()) + 1 == fewest(lengths, capacity):
        return packings[:1]
    everything = np.arange(len(lengths))
    packings = list(packings)
    while len(packings) < how.population:
        # The first is packed by falling length, the others after a slight shuffle of that order.
        spread = 0 if not packings else capacity / 16
        order = everything if not packings else np.argsort(-(lengths + rng.random(len(lengths)) * spread), kind="stable")
        bins = np.zeros(len(lengths), np.int64)
        best_fit(lengths, bins, order, 0, capacity)
        packings.append(bins)
        if int(bins.max()) + 1 == fewest(lengths, capacity):
            return [bins]
    scored = [(_fitness(lengths, p, capacity), p) for p in packings]
    for _ in range(how.children):
        scored.sort(key=lambda s: s[0], reverse=True)
        if -scored[0][0][0] == fewest(lengths, capacity):
            break
        giver, taker = rng.permutation(len(scored))[:2]
        child = crossover(lengths, scored[giver][1], scored[taker][1], capacity, rng)
        fitness = _fitness(lengths, child, capacity)
        if fitness > scored[-1][0] and all(fitness != s[0] for s in scored):
            scored[-1] = (fitness, child)
    scored.sort(key=lambda s: s[0], reverse=True)
    return [p for _, p in scored[: how.population]]


def _cells(items: DataFrame, how: Breeding) -> tuple[DataFrame, int]:
    """Items dealt at random into rows of about ``cell_pieces`` each, the longest first; and the number of rows."""
    n = max(1, -(-items.count() // how.cell_pieces))
    cell = F.pmod(F.xxhash64("id", F.lit(how.seed)), F.lit(n))
    rows = items.groupBy(cell.alias("cell")).agg(F.sort_array(F.collect_list(F.struct("length", "id")), asc=False).alias("items"))
    return rows.select("cell", F.col("items.id").alias("ids"), F.col("items.length").cast("array<int>").alias("lengths")), n


def _epoch(capacity: int, how: Breeding, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell, island = (batch.column(c)[row].as_py() for c in ("cell", "island"))
                lengths = batch.column("lengths")[row].values.to_numpy().astype(np.int64)
                known = batch.column("packings")[row].values
                packings = [] if known is None else [p.values.to_numpy().astype(np.int64) for p in known]
                rng = np.random.default_rng([how.seed, cell, island, epoch])
                best = breed(lengths, packings, capacity, how, rng)
                count, fill = _fitness(lengths, best[0], capacity)
                found = pa.array([[p.astype(np.int32) for p in best]], pa.list_(pa.list_(pa.int32())))
                same = [batch.column(c).slice(row, 1) for c in ("cell", "island", "ids", "lengths")]
                names = ["cell", "island", "ids", "lengths", "packings", "used", "fill"]
                yield pa.RecordBatch.from_arrays([*same, found, pa.array([-count]), pa.array([fill])], names)

    return run


def _bred(cells: DataFrame, capacity: int, how: Breeding) -> DataFrame:
    """Every cell with its best packing."""
    islands = F.explode(F.sequence(F.lit(0), F.lit(how.islands - 1))).alias("island")
    state = cells.select("cell", islands, "ids", "lengths", F.lit(None).cast("array<array<int>>").alias("packings"))
    for epoch in range(how.epochs):
        state = stored(state.mapInArrow(_epoch(capacity, how, epoch), STATE), "packings")
        total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
        if epoch + 1 == how.epochs or state.where(F.col("used") > F.ceil(total / capacity)).isEmpty():
            break
        # The best packing of every island moves on to the next one.
        elite = state.select("cell", F.pmod(F.col("island") + 1, F.lit(how.islands)).alias("island"), F.slice("packings", 1, 1).alias("elite"))
        state = state.join(elite, ["cell", "island"]).select(
            "cell", "island", "ids", "lengths", F.array_distinct(F.concat("packings", "elite")).alias("packings")
        )
    best = F.min_by(F.struct("ids", "lengths", F.col("packings")[0].alias("bins")), F.struct("used", -F.col("fill"), "island"))
    return state.groupBy("cell").agg(best.alias("best")).select("best.*")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's sequence and its place there; ``again`` marks the worst-filled sequence of each cell."""
    for batch in batches:
        for row in range(len(batch)):
            ids, lengths, bins = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("ids", "lengths", "bins"))
            order = np.argsort(bins, kind="stable")
            ids, lengths, bins = ids[order], lengths[order], bins[order]
            first = np.searchsorted(bins, bins)
            before = np.cumsum(lengths) - lengths
            again = bins == np.argmin(np.bincount(bins, lengths))
            columns = [ids, lengths, ids[first], before - before[first], again]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "length", "sequence_id", "offset", "again"])


def pack(items: DataFrame, capacity: int = CAPACITY, how: Breeding = Breeding()) -> DataFrame:
    """Pack ``items`` (``id``, ``length``) into sequences of at most ``capacity``.

    Returns ``id``, ``sequence_id`` (the id of one of its items) and ``offset``.
    Items in a sequence follow each other without gaps. Ids must be unique; items
    without an id or a length are left out, and one longer than ``capacity`` is an error.
    """
    items = items.select(F.col("id").cast("long"), F.col("length").cast("long")).where("id is not null and length is not null")
    fits = F.when(F.col("length").between(0, capacity), F.col("length")).otherwise(F.raise_error(F.lit(f"an item is longer than {capacity}")))
    items = items.withColumn("length", fits)
    columns = ["id", "sequence_id", "offset"]
    packed = items.where(F.col("length") == capacity).select("id", F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = items.where(F.col("length") < capacity)
    while True:
        cells, n = _cells(rest, how)
        placed = stored(_bred(cells, capacity, how).mapInArrow(_places, PLACED), "placed")
        if n == 1:
            return packed.unionByName(placed.select(columns))
        packed = packed.unionByName(placed.where("not again").select(columns))
        rest = placed.where("again").select("id", "length")


SLICE_BYTES = 4 << 20
PIECES = "slot long, doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"
NAMES = [field.split()[0] for field in PIECES.split(", ")]


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text and the end id, cut where a document is longer than ``capacity``.

    Returns a stored table with one row per piece: ``slot`` (unique), ``doc_id``, ``piece``
    (from 0), ``start`` (ids of the document before it), ``length``, ``token_ids`` and
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers. A
    null text counts as empty; rows with a null or repeated ``doc_id`` are all kept.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = word_encoder(name)
        slot = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                ids, lengths = encoder(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<i4")
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                size = np.minimum(lengths[owner] - start, capacity)
                ends = np.concatenate([[0], np.cumsum(size)])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                doc_ids = batch.column(0).slice(at, len(texts)).take(pa.array(owner))
                columns = [slot + np.arange(len(owner)), doc_ids, piece.astype(np.int32), start, size, np.array(sums, np.int64), tokens]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], NAMES)
                at, slot = at + len(texts), slot + len(owner)

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES), "pieces")


def packed_pieces(pieces: DataFrame, capacity: int = CAPACITY, how: Breeding = Breeding()) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset``."""
    places = pack(pieces.select(F.col("slot").alias("id"), "length"), capacity, how)
    return pieces.join(places.withColumnRenamed("id", "slot"), "slot")


def token_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ``token_ids`` and the ``offsets`` at which its pieces start."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.token_ids").alias("token_ids"), F.col("parts.offset").alias("offsets")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies once all are packed into sequences of 4096 tokens.

    ``tokenizer_file`` is by default the word-level BPE file in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = document_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return packed_pieces(pieces.select("slot", *columns)).select(*columns, "sequence_id", "offset")

"""Byte-level BPE encoding and decoding with a rank queue.

All pre-tokens of a batch lie in one doubly linked list of tokens.  A queue
keeps, for each merge rank, a bucket of list positions whose pair has that
rank; a two-level bitmap marks the ranks whose bucket is not empty, and
find-first-set picks the lowest.  A bucket is merged as a whole with array
operations; entries whose pair has changed since they were queued are skipped.
A pre-token of a million characters therefore takes a number of steps that
depends on the ranks in it, not on its length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import ChunkEncoder, slices, text_bytes

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
WORD = 256
SLICE_BYTES = 2 << 20


class RankQueue:
    """Positions by rank; the lowest rank comes first."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (n_ranks // WORD + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Queue each position under its rank; positions without a rank are left out."""
        has = ranks != NO_RANK
        ranks, positions = ranks[has], positions[has]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.concatenate([[0], np.flatnonzero(ranks[1:] != ranks[:-1]) + 1, [len(ranks)]]).tolist()
        for rank, a, b in zip(ranks[starts[:-1]].tolist(), starts[:-1], starts[1:]):
            self.buckets.setdefault(rank, []).append(positions[a:b])
            self.words[rank // WORD] |= 1 << rank % WORD
            self.top |= 1 << rank // WORD

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions, ascending and each once."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        rank = high * WORD + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top &= self.top - 1
        parts = self.buckets.pop(rank)
        at = np.sort(np.concatenate(parts) if len(parts) > 1 else parts[0])
        return rank, at[np.append(True, at[1:] != at[:-1])]


class ByteBpe:
    """A byte-level vocabulary given as token bytes by rank; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        by_id = [b""] * self.size
        for token, rank in ranks.items():
            by_id[rank] = token
        self.tokens = pa.array(by_id, pa.binary())
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of tokens that merge, as sorted keys, their ranks, and the ranks to merge one at a time."""
        keys, ranks = array("q"), array("i")
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.size + right)
                    ranks.append(rank)
        keys, ranks = np.array(keys, np.int64), np.array(ranks, np.int32)
        order = np.argsort(keys)
        keys, ranks = keys[order], ranks[order]
        # A merge whose result can take part in a lower-ranked pair must be done one at a time per pre-token.
        lowest = np.full(self.size, NO_RANK, np.int64)
        np.minimum.at(lowest, keys // self.size, ranks)
        np.minimum.at(lowest, keys % self.size, ranks)
        return keys, ranks, lowest < np.arange(self.size)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        known, ranks, _ = self.pairs
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ranks[at], NO_RANK)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in a row, and how many each has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = int(sizes.sum())
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        # A last position, n, stands for "none" on either side.
        token = np.append(token, 0)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(sizes[sizes > 0]) - 1
        after[ends], before[np.append(0, ends[:-1] + 1)] = n, n
        alive = np.ones(n + 1, bool)
        rank_at = np.full(n + 1, NO_RANK, np.int32)
        queue = RankQueue(self.size)
        one_by_one = self.pairs[2]

        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        done = whole >= 0
        first = np.cumsum(sizes) - sizes
        alive[:n][done[piece]] = False
        alive[first[done]], token[first[done]] = True, whole[done]

        open_ = np.flatnonzero(alive[:n] & (after[:n] < n) & ~done[piece])
        rank_at[open_] = self._pair_rank(token[open_], token[after[open_]])
        queue.push(rank_at[open_], open_)
        while queue.top:
            rank, at = queue.pop()
            at = at[rank_at[at] == rank]
            if not len(at):
                continue
            if one_by_one[rank]:
                rest = np.append(False, piece[at[1:]] == piece[at[:-1]])
                queue.push(rank_at[at[rest]], at[rest])
                at = at[~rest]
            elif len(at) > 1:
                # Where pairs overlap (a token repeated), every second one is merged, from the left.
                joined = np.append(False, after[at[:-1]] == at[1:])
                if joined.any():
                    index = np.arange(len(at))
                    at = at[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
            right = after[at]
            token[at], alive[right], rank_at[right] = rank, False, NO_RANK
            after[at] = after[right]
            before[after[at]] = at
            left = before[at]
            left = left[left < n]
            changed = np.concatenate([at, left])
            follow = after[changed]
            rank_at[changed] = np.where(follow < n, self._pair_rank(token[changed], token[follow]), NO_RANK)
            queue.push(rank_at[changed], changed)
        kept = np.flatnonzero(alive[:n])
        return token[kept], np.bincount(piece[kept], minlength=len(pieces))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The bytes of each run of ids, as binary values."""
        taken = self.tokens.take(pa.array(ids, pa.int32()))
        data, offsets = text_bytes(taken) if len(taken) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        ends = offsets[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
        )


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


@lru_cache(maxsize=1)
def _vocabulary(file_name: str) -> ByteBpe:
    with open(SparkFiles.get(file_name), "rb") as lines:
        return ByteBpe(read_ranks(lines))


def chunk_encoder(bpe: ByteBpe, pattern: str) -> ChunkEncoder:
    """Encodes whole texts by ``bpe``, each match of ``pattern`` by itself."""
    split = regex.compile(pattern)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces: list[bytes] = []
        per_chunk = np.zeros(len(chunks), np.int64)
        for k, chunk in enumerate(chunks):
            found = split.findall(chunk)
            per_chunk[k] = len(found)
            pieces.extend(map(str.encode, found))
        ids, lengths = bpe.encode_pieces(pieces)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_chunk)])]
        return ids, np.diff(ends)

    return ChunkEncoder(encode)


def ship_ranks(spark: SparkSession, ranks_file: str) -> str:
    """Send a rank file to every executor; returns the name to give to the functions below."""
    spark.sparkContext.addFile(ranks_file)
    return ranks_file.rstrip("/").rpartition("/")[2]


def tokens_of(text: Column, ranks_name: str, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of each whole text's ``token_ids`` and of the bytes they decode to, ``decoded``.

    A null or empty text has no ids. Each match of ``pattern`` is encoded by
    itself; strings of special tokens are ordinary text. ``pattern`` must not match
    across a place where ASCII white space begins, apart from runs of white space.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _vocabulary(ranks_name)
        encoder = chunk_encoder(bpe, pattern)
        for batch in batches:
            # Each slice's tokens go out before the next is encoded.
            for texts in slices(batch, SLICE_BYTES):
                ids, lengths = encoder(texts)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32()))
                yield pa.StructArray.from_arrays([lists, bpe.decode(ids, lengths)], ["token_ids", "decoded"])

    return encode(text)


def token_bytes(ids: Column, ranks_name: str) -> Column:
    """The bytes that an array of token ids stands for; null or no ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _vocabulary(ranks_name)
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            yield bpe.decode(batch.flatten().to_numpy(zero_copy_only=False), lengths)

    return decode(ids)


def encoded_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` with the ``token_ids`` of its whole text and their ``decoded`` bytes."""
    name = ship_ranks(docs.sparkSession, ranks_file)
    return docs.select("doc_id", tokens_of(F.col("text"), name).alias("tokens")).select("doc_id", "tokens.*")


def tokenized_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``ranks_file`` is by default the multilingual rank file in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = F.col("token_ids")
    return encoded_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_file).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

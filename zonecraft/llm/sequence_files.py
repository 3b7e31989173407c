"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents follow each other in ascending ``doc_id`` order, cut into sequences
of a fixed length. Each file is in the Arrow IPC file format; its record
batches hold the columns

    ids    fixed-size list of uint16 (uint32 for large vocabularies)
    mask   fixed-size list of booleans, false where the last sequence of a file is padded
    docs   list of (doc_id, start): the documents that begin in the sequence

Every batch but a file's last holds the same number of sequences, so the
place of any sequence is known, and a memory-mapped file gives it without a copy.
A table of files, written last, says which files make up the corpus: those
of failed or repeated tasks are not in it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .chunks import ChunkEncoder, gather, slices
from .storage import shared_path, stored

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 1
WORD_END = "</w>"
DOC = pa.struct([("doc_id", pa.int64()), ("start", pa.int32())])


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def ship_tokenizer(spark: SparkSession, tokenizer_file: str) -> str:
    """Send a tokenizer file to every executor; returns the name to give to :func:`word_encoder`.

    Texts are encoded word by word, which is right only for tokenizers that
    ignore case and white space; any other file is refused.
    """
    tokenizer = _load(tokenizer_file)
    parts = [tokenizer.encode(w, add_special_tokens=False).ids for w in ("some", "words", ",", "here")]
    if tokenizer.encode(" Some\n  WORDS,\there ", add_special_tokens=False).ids != list(chain.from_iterable(parts)):
        raise ValueError(f"{tokenizer_file} holds a tokenizer that minds case or white space")
    spark.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rpartition("/")[2]


@lru_cache(maxsize=1)
def word_encoder(file_name: str) -> tuple[Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], type]:
    """The encoder of a shipped tokenizer file and the smallest type that holds its ids.

    A worker keeps it from task to task, with the words it has met so far.
    """
    tokenizer = _load(SparkFiles.get(file_name))

    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    word_tokens = tokenizer.model.tokenize

    def flat(found: Iterable[list[int]], n: int) -> tuple[np.ndarray, np.ndarray]:
        found = list(found)
        lengths = np.fromiter(map(len, found), np.int64, n)
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat((e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)), len(texts))

    def joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words encoded many at a time; the last token of each is marked as such."""
        ids, _ = each([" ".join(words[k : k + 1000]) for k in range(0, len(words), 1000)])
        lengths = np.diff(np.flatnonzero(ends_word[ids]), prepend=-1)
        return (ids, lengths) if len(lengths) == len(words) else each(words)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # 0: needs the whole tokenizer, 1: letters alone, 2: ASCII letters in lower case, which its model takes as they are
        kind = np.fromiter((c.isalpha() * (1 + (c.isascii() and c.islower())) for c in chunks), np.int8, len(chunks))
        parts = [[c for c, k in zip(chunks, kind) if k == wanted] for wanted in range(3)]
        plain_words = ([t.id for t in word_tokens(w)] for w in parts[2])
        ids, lengths = zip(each(parts[0]), joined(parts[1]), flat(plain_words, len(parts[2])))
        ids, lengths = np.concatenate(ids), np.concatenate(lengths)
        order = np.empty(len(chunks), np.int64)
        order[np.argsort(kind, kind="stable")] = np.arange(len(chunks))
        return gather(ids, (np.cumsum(lengths) - lengths)[order], lengths[order]), lengths[order]

    chunks = ChunkEncoder(encode, lambda chunk: chunk.strip("\t\n\v\f\r "), 800_000)
    return lambda texts: chunks(pc.ascii_lower(texts)), np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class _Writer:
    """Gathers ids until a record batch of sequences is full."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: type):
        self.length, self.dtype = length, dtype
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length)), ("docs", pa.list_(DOC))])
        self.out = pa.ipc.new_file(sink, self.schema)
        self.ids = np.zeros(0, dtype)
        self.doc_ids, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> None:
        self.doc_ids = np.concatenate([self.doc_ids, doc_ids])
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids.astype(self.dtype)])
        size = self.length * BATCH_SEQUENCES
        done = len(self.ids) // size * size
        for at in range(0, done, size):
            self._write(self.ids[at : at + size], at)
        self._drop(done)

    def _drop(self, done: int) -> None:
        first = int(np.searchsorted(self.starts, done))
        self.ids, self.doc_ids, self.starts = self.ids[done:].copy(), self.doc_ids[first:], self.starts[first:] - done

    def _write(self, ids: np.ndarray, at: int) -> None:
        n = -(-len(ids) // self.length)
        mask = np.arange(n * self.length) < len(ids)
        ids = np.append(ids, np.zeros(n * self.length - len(ids), self.dtype))
        bounds = np.searchsorted(self.starts, at + np.arange(n + 1) * self.length)
        a, b = bounds[0], bounds[-1]
        docs = pa.StructArray.from_arrays(
            [pa.array(self.doc_ids[a:b]), pa.array(((self.starts[a:b] - at) % self.length).astype(np.int32))], fields=list(DOC)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(pa.array((bounds - a).astype(np.int32)), docs),
        ]
        self.out.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if len(self.ids):
            self._write(self.ids, 0)
        self.out.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text and write the files below ``folder``, which all executors must reach.

    Returns the table of files: ``part`` (in document order), ``file``,
    ``n_docs``, ``n_tokens`` and ``start``, the number of ids before the file.
    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and gives
    the end id alone, a row without ``doc_id`` is left out, and rows that share one are all kept.
    """
    spark = docs.sparkSession
    name = ship_tokenizer(spark, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, dtype = word_encoder(name)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        n_docs = n_tokens = 0
        writer = sink = None
        for batch in batches:
            doc_ids, at = batch.column(0).to_numpy(), 0
            for texts in slices(batch.column(1)):
                if writer is None:
                    system, place = _file(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(place)
                    writer = _Writer(sink, length, dtype)
                ids, lengths = encoder(texts)
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id)
                writer.add(ids, doc_ids[at : at + len(texts)], ends - lengths + np.arange(len(texts)))
                at, n_docs, n_tokens = at + len(texts), n_docs + len(texts), n_tokens + len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = stored(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "sequence-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


class SequenceFile:
    """Random access to the sequences of one file; a local file is memory-mapped and nothing is copied."""

    def __init__(self, path: str):
        system, place = _file(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))
        batches = self.reader.num_record_batches
        self.per_batch = self.reader.get_batch(0).num_rows
        self.length = self.reader.schema.field("ids").type.list_size
        self._len = (batches - 1) * self.per_batch + self.reader.get_batch(batches - 1).num_rows

    def __len__(self) -> int:
        return self._len

    def __getitem__(self, k: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``k``."""
        if not 0 <= k < self._len:
            raise IndexError(k)
        batch, at = self.reader.get_batch(k // self.per_batch), k % self.per_batch * self.length
        ids, mask = (batch.column(c).values.slice(at, self.length) for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    def documents(self) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
        """Per record batch piece: ``(doc_id or None to go on with the last, ids)``."""
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = batch.column("ids").values.to_numpy(zero_copy_only=True)[: batch.column("mask").values.true_count]
            docs = batch.column("docs")
            sequence = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())
            starts = sequence * self.length + docs.flatten().field("start").to_numpy()
            ends = np.append(starts, len(ids))
            if ends[0]:
                yield None, ids[: ends[0]]
            for doc_id, a, b in zip(docs.flatten().field("doc_id").to_pylist(), ends[:-1], ends[1:]):
                yield doc_id, ids[a:b]


def read_documents(files: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found: list[list[int]] = []
                start = row["start"]
                for doc_id, ids in SequenceFile(row["file"]).documents():
                    if doc_id is not None:
                        found.append([doc_id, start, 0, 0])
                    found[-1][2] += len(ids)
                    found[-1][3] = zlib.crc32(ids.astype("<u4"), found[-1][3])
                    start += len(ids)
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as sequence files in the shared folder and read them back.

    ``tokenizer_file`` is by default the word-level BPE file in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_documents(write_sequences(docs, shared_path(spark, "sequences"), tokenizer_file))

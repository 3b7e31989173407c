"""Cut texts into chunks so that every distinct chunk is tokenized once.

Texts are cut where ASCII white space begins and where a sentence mark follows
an ASCII letter. Tokenizers that never join characters across such places give
each chunk the same ids wherever it occurs.  A corpus has far fewer distinct chunks than
chunks, so a batch is cut, its distinct chunks are encoded, and the ids are
put back in order with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
SENTENCE_MARK = np.zeros(256, bool)
SENTENCE_MARK[list(b".,;:!?")] = True
# White space outside ASCII and the separators U+001C to U+001F. A run that mixes
# them with ASCII white space must not be cut, so such texts stay whole.
OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def slices(texts: pa.Array, max_bytes: int = 16 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` (null as empty) of about ``max_bytes`` each, at least one text long."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(size, size[start] + max_bytes, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with the end of the last)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` for each start s and length n, one after the other."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = text_bytes(texts)
    space = ASCII_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | (SENTENCE_MARK[data[1:]] & ASCII_LETTER[data[:-1]])
    for k in np.flatnonzero(pc.match_substring_regex(texts, OTHER_SPACE).to_numpy(zero_copy_only=False)):
        cut[offsets[k] : offsets[k + 1]] = False
    cut[offsets] = True
    at = np.flatnonzero(cut)
    chunks = pa.Array.from_buffers(
        pa.string(), max(len(at) - 1, 0), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return chunks, np.searchsorted(at, offsets)


class ChunkEncoder:
    """Ids of whole texts from a function that encodes a list of distinct chunks.

    ``plain`` brings chunks with the same ids into one form. The ids of chunks
    seen before are kept, up to ``max_chunks``; then the memory starts anew, so
    a worker's memory stays bounded.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        plain: Callable[[str], str] = str,
        max_chunks: int = 500_000,
    ):
        self.encode = encode
        self.plain = plain
        self.max_chunks = max_chunks
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _places(self, distinct: list[str]) -> np.ndarray:
        if len(self.known) + len(distinct) > self.max_chunks:
            self._forget()
        distinct = list(map(self.plain, distinct))
        new = [c for c in dict.fromkeys(distinct) if c not in self.known]
        if new:
            ids, lengths = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return np.fromiter((self.known[c] for c in distinct), np.int64, len(distinct))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and how many each text has."""
        chunks, bounds = _chunks(texts)
        if not len(chunks):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        coded = chunks.dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.ids, self.ends[place], lengths), before[bounds[1:]] - before[bounds[:-1]]

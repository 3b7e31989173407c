"""Packing of documents: every token once, no gaps, as few sequences as possible."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from rows import frame, odd_texts, prose
from tokenizers import Tokenizer

from zonecraft.llm import sequence_packing as sp

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences_of(rows) -> dict[int, int]:
    """The filled length of each sequence, after checking that its items lie side by side."""
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in found.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
    return {k: sum(n for _, n in v) for k, v in found.items()}


def test_documents_are_packed_whole_and_can_be_read_back(spark):
    texts = {k: prose(k, 20 + 37 * k % 90) for k in range(60)} | odd_texts() | {70: prose(70, 500)}
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    docs = frame(spark, texts)
    pieces = sp.document_pieces(docs.unionByName(docs.where("doc_id = 3")), WORD_BPE, capacity=64)
    packed = sp.packed_pieces(pieces, capacity=64).cache()
    rows = packed.collect()
    assert max(sequences_of(rows).values()) <= 64
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["piece"], r["slot"])):
        assert r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4"))
        assert r["start"] == 64 * r["piece"] and len(r["token_ids"]) == r["length"]
        ids[r["doc_id"]] += r["token_ids"]
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    assert len([r for r in rows if r["doc_id"] == 3 and r["piece"] == 0]) == 2
    assert {i: v for i, v in ids.items() if i != 3} == {i: v for i, v in expected.items() if i != 3}
    whole = sp.token_sequences(packed).collect()
    assert sum(len(r["token_ids"]) for r in whole) == sum(r["length"] for r in rows)


def test_many_cells_cost_no_sequences(spark):
    """Pieces dealt to cells of fifty still fill as few sequences as their total length allows."""
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 40, 3000).tolist() + [100, 100]
    items = spark.createDataFrame(list(enumerate(lengths)), "id long, length int")
    placed = sp.pack(items, 100, sp.Breeding(cell_pieces=50)).join(items, "id").collect()
    assert sorted(r["id"] for r in placed) == list(range(len(lengths)))
    used = sequences_of(placed)
    assert max(used.values()) <= 100
    assert len(used) <= -(-sum(lengths) // 100) * 1.01


def test_breeding_beats_best_fit():
    """Triples that fill a sequence exactly: best fit wastes sequences, breeding saves some of them."""
    rng = np.random.default_rng(3)
    a = rng.integers(300, 400, 60)
    b = rng.integers(250, 350, 60)
    lengths = -np.sort(-np.concatenate([a, b, 1000 - a - b]))
    first = np.zeros(180, np.int64)
    fitted = sp.best_fit(lengths, first, np.arange(180), 0, 1000)
    packings = []
    for _ in range(20):
        packings = sp.breed(lengths, packings, 1000, sp.Breeding(), rng)
    best = packings[0]
    assert np.bincount(best, lengths).max() <= 1000
    assert 60 <= best.max() + 1 < fitted


def test_empty_tables_and_long_items(spark):
    assert sp.pack(spark.createDataFrame([], "id long, length int")).count() == 0
    assert sp.packed_pieces(sp.document_pieces(frame(spark, {}), WORD_BPE)).count() == 0
    with pytest.raises(Exception, match="longer than 10"):
        sp.pack(spark.createDataFrame([(1, 11)], "id long, length int"), 10).collect()

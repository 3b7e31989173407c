"""Byte-level BPE against tiktoken, and sequence files against the tokenizer they use."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from rows import frame, odd_texts, prose
from tokenizers import Tokenizer

from zonecraft.llm import byte_bpe, sequence_files

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORD_BPE = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    more = {1: prose(1, 300), 2: prose(2, 50, "fr"), 3: "a" * 5001, 4: "ab" * 999, 5: "it's  they'll\t\r\n 123,456 ?!… x.y,z", 6: prose(1, 300)}
    return more | odd_texts() | {8: "a \u2003 b\u3000 c \u1680x\u00a0 y\x85 q \u2028\n r\u205f  s \u202f."} | {7: "THE <|endoftext|> mark,̈ İ É"}


def test_ids_match_tiktoken_and_decode_to_the_text(spark, texts):
    with open(RANKS, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in byte_bpe.encoded_documents(frame(spark, texts), RANKS).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        assert rows[doc_id]["token_ids"] == reference.encode_ordinary(text or "")
        assert bytes(rows[doc_id]["decoded"]) == (text or "").encode()


def test_decoding_alone(spark, texts):
    name = byte_bpe.ship_ranks(spark, RANKS)
    coded = byte_bpe.encoded_documents(frame(spark, texts), RANKS)
    assert coded.where(byte_bpe.token_bytes(coded["token_ids"], name) != coded["decoded"]).count() == 0


def test_merges_that_lower_a_later_rank():
    """"aba" has a lower rank than "ab", so only the first "ab" of "abab" may merge before it is looked for."""
    ranks = {bytes([b]): b for b in range(256)} | {b"ba": 256, b"aba": 257, b"ab": 258}
    reference = tiktoken.Encoding("tiny", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(ranks)
    for text in ["abab", "aabab", "babab", "ababbaab", "aab", "ab"]:
        ids, _ = bpe.encode_pieces([text.encode()])
        assert ids.tolist() == reference.encode_ordinary(text)


def test_sequence_files_hold_every_document_in_order(spark, texts, tmp_path):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    files = sequence_files.write_sequences(frame(spark, texts), str(tmp_path), WORD_BPE, length=16)
    rows = sequence_files.read_documents(files).orderBy("doc_id").collect()
    start = 0
    assert [r["doc_id"] for r in rows] == sorted(i for i in texts if i is not None)
    for row in rows:
        ids = np.array(tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_random_access_gives_views_of_equal_length(spark, tmp_path):
    texts = {k: prose(k, 400) for k in range(40)}
    files = sequence_files.write_sequences(frame(spark, texts).coalesce(1), str(tmp_path), WORD_BPE, length=8).collect()
    for row in files:
        file = sequence_files.SequenceFile(row["file"])
        found = [file[k] for k in range(len(file))]
        assert {len(ids) for ids, _ in found} == {8} and not any(ids.flags.owndata for ids, _ in found)
        assert sum(mask.true_count for _, mask in found) == row["n_tokens"]
        with pytest.raises(IndexError):
            file[len(file)]


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, {})
    assert byte_bpe.encoded_documents(docs, RANKS).count() == 0
    assert sequence_files.read_documents(sequence_files.write_sequences(docs, str(tmp_path), WORD_BPE)).count() == 0

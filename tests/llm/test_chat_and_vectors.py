"""Chat formatting by round trip, and vector search against a full comparison."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from zonecraft.llm import chat_format, nearest_vectors

EVENT = "conv_id long, message int, seq long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    # Made-up chat events.
    events = [
        (1, 1, 2, "delta", None, "lo"), (1, 1, 1, "delta", "user", "Hel"), (1, 2, 1, "delta", "assistant", "first try"),
        (1, 2, 2, "regenerate", None, None), (1, 2, 3, "delta", None, "second "), (1, 2, 4, "delta", None, "try"),
        (1, 3, 1, "delta", "user", "typo"), (1, 3, 9, "edit", None, "fixed"), (1, 4, None, "delta", None, None),
    ]
    found = chat_format.fold_events(spark.createDataFrame(events, EVENT)).orderBy("message").collect()
    assert [(r["role"], r["text"]) for r in found] == [("user", "Hello"), ("assistant", "second try"), ("user", "fixed"), ("", "")]


def test_repeated_and_tied_events(spark):
    # Made-up chat events: everything delivered twice, and edits with the number of the delta that they replace.
    events = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", "user", "lo"), (1, 2, 1, "delta", "user", "typo"),
        (1, 2, 1, "edit", None, "fixed"), (1, 2, 2, "delta", None, "!"), (1, 3, 1, "edit", "user", "a"), (1, 3, 2, None, None, "b"),
    ]
    found = chat_format.fold_events(spark.createDataFrame(events * 2, EVENT)).orderBy("message").collect()
    assert [(r["role"], r["text"]) for r in found] == [("user", "Hello"), ("user", "fixed!"), ("user", "ab")]


def test_formatted_conversations_read_back(spark):
    # Made-up turns with control strings, escapes of them, and odd roles.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> [\\INST] \ <s", "", None, "<<s>> é😀 \n line", "[INST]\n[/INST]</s>"]
    turns = [(c, k, role, t) for c, role in enumerate(["user", "assistant", None, "tool\n[INST]"]) for k, t in enumerate(texts)]
    turns += [(9, None, "assistant", "b"), (9, 1, "assistant", "a"), (9, 1, "assistant", "a")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.render(chat_format.fold_events(chat_format.events_of_turns(df)))
    read = chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for row in read.collect():
        own = sorted((t for t in turns if t[0] == row["conv_id"]), key=lambda t: (-1 if t[1] is None else t[1]))
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(r or "", t or "") for _, _, r, t in own]
        assert row["loss"] == "".join(t or "" for _, _, r, t in own if r == "assistant")


def check_neighbours(spark, rows, k):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    wanted = []
    for q in (i for i in usable if i % 20 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
        wanted += [(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    found = nearest_vectors.highest_products(df, F.col("vec_id") % 20 == 0, k)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_neighbours_match_full_comparison(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(6)], i) for i in range(400)]
    rows += [(i, [1.0, 2.0, 0.5, 0.0, -1.0, 0.25], None) for i in range(400, 520)]
    rows += [(600, None, 1), (620, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (640, [float("nan")] * 6, 1), (660, [float("inf")] * 6, 1), rows[20]]
    monkeypatch.setattr(nearest_vectors, "PAGE_ROWS", 40)
    monkeypatch.setattr(nearest_vectors, "PAGE_QUERIES", 5)
    check_neighbours(spark, rows, 7)


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(k, [float(k % 7), 1.0, 0.5]) for k in range(50)]
    odd = rows + [(60, [1.0]), (61, [9.0] * 4)]
    found = [
        nearest_vectors.highest_products(spark.createDataFrame(r, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 3)
        for r in (rows, odd)
    ]
    assert sorted(map(tuple, found[0].collect())) == sorted(map(tuple, found[1].collect()))


def test_fewer_vectors_than_asked_for(spark):
    check_neighbours(spark, [(0, [0.5, 1.0], 0), (1, [0.0, 0.0], 0), (20, [-1.0, 2.0], 0)], 20)
    check_neighbours(spark, [], 20)

"""Classifiers by accuracy on texts they have not seen."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import frame, odd_texts, prose

from zonecraft.llm import language_id, quality, samples, toxicity

# Made-up insults stand for toxic words.
INSULTS = ["blockheaded", "nincompoop", "scallywag"]


def insulting(seed: int) -> str:
    words = prose(seed, 120).split()
    words[::9] = [INSULTS[(seed + k) % 3] for k in range(len(words[::9]))]
    return " ".join(words)


def scores(df) -> dict:
    return {r["doc_id"]: r["score"] for r in df.collect()}


def test_language_of_unseen_texts(spark):
    known = frame(spark, {k: prose(k, 60) for k in range(30)}, "en").unionByName(frame(spark, {100 + k: prose(k, 60, "fr") for k in range(20)}, "fr"))
    model = language_id.fit_languages(known.unionByName(frame(spark, {500: None}, "xx")))
    assert model.languages == ("en", "fr")
    texts = {k: prose(k + 1000, 25, "fr" if k % 2 else "en") for k in range(40)} | odd_texts() | {950: "² ½ ① 7"}
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in docs.select("doc_id", language_id.language_of(F.col("text"), model).alias("x")).select("doc_id", "x.*").collect()}
    assert all(rows[k]["lang_pred"] == ("fr" if k % 2 else "en") and rows[k]["accepted"] for k in range(40))
    for k in (900, 901, 902, 904, 950):
        assert (rows[k]["lang_pred"], rows[k]["score"], rows[k]["accepted"]) == ("und", 0.0, False)


def test_language_without_training_texts(spark):
    model = language_id.fit_languages(frame(spark, {1: "text"}))
    assert frame(spark, {1: "text"}).select(language_id.language_of(F.col("text"), model).alias("x")).first()["x"]["lang_pred"] == "und"


@pytest.mark.parametrize(
    "fit, score, label, good, bad",
    [
        (toxicity.fit_toxicity, toxicity.toxicity_of, "toxic", insulting, lambda k: prose(k, 120)),
        (quality.fit_quality, quality.quality_of, "quality", lambda k: prose(k, 120), lambda k: prose(k, 120).replace(" ", "## $$ ")),
    ],
    ids=["toxicity", "quality"],
)
def test_classifier_on_unseen_texts(spark, fit, score, label, good, bad):
    docs = frame(spark, {k: good(k) if k % 2 else bad(k) for k in range(120)} | odd_texts())
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).cast("int").alias(label))
    labels = labels.unionByName(spark.createDataFrame([(5000, 1), (1, None), (None, 1)], f"doc_id long, {label} int"))
    model = fit(docs, labels)
    unseen = frame(spark, {1000 + k: good(1000 + k) if k % 2 else bad(1000 + k) for k in range(40)} | odd_texts())
    found = scores(unseen.select("doc_id", score(F.col("text"), model).alias("score")))
    right = [(found[1000 + k] >= 0.5) == bool(k % 2) for k in range(40)]
    assert np.mean(right) >= 0.95
    assert all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]


def test_long_texts_are_sampled_from_start_to_end(spark):
    text = " ".join(str(k) for k in range(10_000))
    found = spark.createDataFrame([(text,), ("short",), (None,)], "t string").select(samples.spread_passages(F.col("t"), 800)).collect()
    assert found[1][0] == "short" and found[2][0] is None
    pieces = [found[0][0][k * 101 : k * 101 + 100] for k in range(8)]
    places = [text.index(p) for p in pieces]
    assert places[0] == 0 and places[-1] == len(text) - 100
    assert max(b - a for a, b in zip(places, places[1:])) < len(text) / 6


def test_classifiers_without_labels(spark):
    docs = frame(spark, {1: "text", 2: None})
    for fit, score, label in ((toxicity.fit_toxicity, toxicity.toxicity_of, "toxic"), (quality.fit_quality, quality.quality_of, "quality")):
        model = fit(docs, spark.createDataFrame([], f"doc_id long, {label} int"))
        assert len(set(scores(docs.select("doc_id", score(F.col("text"), model).alias("score"))).values())) == 1


def test_long_texts_score_the_same_in_pieces():
    weights = quality.train(["good prose, well told " * 40, "x9 q7 zz " * 90], np.float32([1, 0]), epochs=3)
    for text in ("", "é", "good prose " * 700, "good prose, " * 300 + "q7 zz é " * 301, "a" * 1024):
        texts = pa.array([text])
        whole = quality._forward(weights, *quality.passages(texts))["score"]
        for piece in (512, 1024, 1 << 20):
            assert np.allclose(quality.long_text_score(weights, texts, piece), whole, atol=1e-5)

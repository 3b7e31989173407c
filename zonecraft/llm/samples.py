"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelledTexts:
    """Texts labelled 0 and 1, and by how much the sample shifts the log-odds of label 1."""

    zeros: list[str]
    ones: list[str]
    shift: float


PASSAGES = 8


def spread_passages(text: Column, chars: int) -> Column:
    """The whole text, or of a text longer than ``chars`` characters as many in passages spread evenly from start to end."""
    size = chars // PASSAGES
    step = (F.length(text) - size) / (PASSAGES - 1)
    places = F.sequence(F.lit(0), F.lit(PASSAGES - 1))
    parts = F.transform(places, lambda k: F.substring(text, F.floor(k * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) > chars, F.array_join(parts, " ")).otherwise(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, chars: int) -> LabelledTexts:
    """At most ``per_label`` texts for each value of ``label``, those with the lowest hash of ``doc_id``.

    Texts longer than ``chars`` are represented by passages from all of their length. Labels other than 0 and 1
    and labels without a document take no part; a null text counts as empty.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("mark"), F.xxhash64("doc_id").alias("spot"))
    picked = [marked.where(F.col("mark") == v).orderBy("spot", "doc_id").limit(per_label) for v in (0, 1)]
    share = {r["mark"]: r["count"] for r in marked.groupBy("mark").count().collect()}
    rows = (
        docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("spot", "mark", F.coalesce(spread_passages(F.col("text"), chars), F.lit("")).alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (r["spot"], r["text"]))
    zeros, ones = ([r["text"] for r in rows if r["mark"] == v] for v in (0, 1))
    shift = math.log(len(ones) / len(zeros)) - math.log(share[1] / share[0]) if zeros and ones else 0.0
    return LabelledTexts(zeros, ones, shift)

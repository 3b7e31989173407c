"""Identify the language of texts by how well each language's dictionary compresses them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .compression import compressor, windows

UNDETERMINED = "und"
WINDOW_BYTES = 1024
PASSAGE_CHARS = 200
DICTIONARY_BYTES = 64 << 10
PASSAGES = 400
MIN_MARGIN = 0.002
LETTER = regex.compile(r"\p{L}")
RESULT = "struct<lang_pred: string, score: double, margin: double, accepted: boolean>"


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw dictionary content per language, the language with the most training texts first."""

    languages: tuple[str, ...]
    contents: tuple[bytes, ...]


def fit_languages(docs: DataFrame, passages: int = PASSAGES) -> LanguageDictionaries:
    """Build one dictionary per value of ``lang`` from labelled documents.

    A dictionary holds one passage of ``PASSAGE_CHARS`` characters from each of at
    most ``passages`` documents, those with the lowest hash of their id, and at
    most ``DICTIONARY_BYTES`` bytes. Rows without text or language take no part.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = [r["lang"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    spot = F.xxhash64("doc_id")
    start = F.pmod(spot, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    rows = (
        known.select("lang", spot.alias("spot"), F.col("text").substr(start.cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("spot", "passage")))
        .where(F.col("n") <= passages)
        .orderBy("lang", "n")
        .collect()
    )
    content = {lang: "\n".join(r["passage"].lower() for r in rows if r["lang"] == lang) for lang in order}
    return LanguageDictionaries(tuple(order), tuple(content[x].encode()[:DICTIONARY_BYTES] for x in order))


def language_of(text: Column, model: LanguageDictionaries, min_margin: float = MIN_MARGIN) -> Column:
    """Language of each whole text: a struct of ``lang_pred``, ``score``, ``margin`` and ``accepted``.

    The text is compressed window by window with every dictionary and the
    language with the smallest total wins; equal totals go to the language with
    more training texts. ``margin`` is by how much the second-best total is
    larger, as a share; below ``min_margin`` the text is not accepted. ``score``
    is the winner's weight among all languages, from 0 to 1. A null text, a text
    without any letter and an empty model give ``und``, score 0, not accepted.
    """
    languages, contents = model.languages, model.contents

    @F.arrow_udf(RESULT)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [compressor(c, WINDOW_BYTES) for c in contents]

        def one(text: str | None) -> tuple[str, float, float, bool]:
            if not compressors or text is None or not LETTER.search(text):
                return UNDETERMINED, 0.0, 0.0, False
            total = np.zeros(len(compressors))
            for window in windows(text.lower().encode(), WINDOW_BYTES):
                total += [len(c.compress(window)) for c in compressors]
            best = int(np.argmin(total))
            excess = total / total[best] - 1
            margin = float(np.delete(excess, best).min()) if len(total) > 1 else 1.0
            return languages[best], float(1 / np.exp(-50 * excess).sum()), margin, margin >= min_margin

        for batch in batches:
            found = list(zip(*(one(t.as_py()) for t in batch))) or [(), (), (), ()]
            kinds = pa.string(), pa.float64(), pa.float64(), pa.bool_()
            yield pa.StructArray.from_arrays(
                [pa.array(x, k) for x, k in zip(found, kinds)], ["lang_pred", "score", "margin", "accepted"]
            )

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )

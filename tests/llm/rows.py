"""Small documents, invented for the tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, content string, start int, n_words string"
WORDS = {
    "en": "the of and river stone house walking under bright morning people garden window letter".split(),
    "fr": "le la des rivière pierre maison marcher sous brillant matin jardin fenêtre lettre gens".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """``n`` random words of a language; most are made of two, so long runs of them never repeat by chance."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", rng.choice(WORDS[lang])]) for _ in range(n))


def frame(spark, texts: dict[int | None, str | None], lang: str | None = None):
    """Documents with more columns, whose names the operators use inside."""
    rows = [(i, t, lang, None, len(t or ""), "mine", 7, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def odd_texts() -> dict[int | None, str | None]:
    return {900: None, 901: "", 902: " \n ", 903: "word", 904: "12 34 !!", 905: "x" * 70_000, 906: "é ñ 日本語 \u0000 z", None: "no id"}

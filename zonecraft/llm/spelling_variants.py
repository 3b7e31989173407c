"""Group spelling variants: give every rare spelling the common word it is one edit away from.

Comparing all words with each other is out of the question, and so is generating
every string one edit away from a word over a full alphabet.  Letters are therefore
hashed to a few symbols first.  Words one edit apart have reduced forms that are
at most one edit apart, and over a few symbols a form has few neighbours, so
all of them can be generated and looked up among the reduced forms that
exist.  The words behind two neighbouring forms are then compared as they are written.

Everything after the count works on the vocabulary, which grows far slower than the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

WORD = "[A-Za-z\\u00C0-\\u00FF]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "abcdefgh"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5


def long_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_length`` letters, repeats included.

    Letters are those of ASCII, brought to lower case, and U+00C0 to U+00FF as they are.
    A null text has no words.
    """
    # Runs are maximal: a match starts where a run starts and gives nothing back.
    found = F.regexp_extract_all("text", F.lit(f"{WORD}{{{min_length},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", F.translate("word", UPPER, UPPER.lower()).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of at least ``min_length`` letters that occur at least ``min_count`` times, with their count ``n``."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def reduced(word: str) -> Column:
    """The word with each letter hashed to one of the symbols."""
    symbol = lambda c: F.substring(F.lit(SYMBOLS), F.pmod(F.xxhash64(c), F.lit(len(SYMBOLS))).cast("int") + 1, F.lit(1))
    return F.array_join(F.transform(F.split(word, ""), symbol), "")


def one_edit_away(form: str) -> Column:
    """All forms one deleted, replaced or inserted symbol away from ``form``, and the form itself."""
    symbols = F.array(*map(F.lit, SYMBOLS))
    end = F.length(form)
    head = lambda i: F.substring(form, F.lit(1), i)
    tail = lambda i: F.substring(form, i + 1, end)
    inside = F.sequence(F.lit(1), end)
    deleted = F.transform(inside, lambda i: F.concat(head(i - 1), tail(i)))
    replaced = F.flatten(F.transform(inside, lambda i: F.transform(symbols, lambda s: F.concat(head(i - 1), s, tail(i)))))
    inserted = F.flatten(F.transform(F.sequence(F.lit(0), end), lambda i: F.transform(symbols, lambda s: F.concat(head(i), s, tail(i)))))
    return F.array_distinct(F.concat(deleted, replaced, inserted))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words exactly one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` with counts ``n``.
    """
    coded = stored(words.where(F.length("word") > 0).select("word", "n", reduced("word").alias("form")), "reduced-words")
    forms = coded.select("form").distinct()
    around = forms.select("form", F.explode(one_edit_away("form")).alias("other"))
    meeting = stored(around.join(forms.withColumnRenamed("form", "other"), "other"), "neighbouring-forms")
    others = coded.select(F.col("form").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = coded.select("word", "form").join(meeting, "form").join(others, "other")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms that starts at each word with a form.

    Counts rise along a chain, so it ends; each round doubles the steps taken.
    """
    chain = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if chain.join(further, "root", "left_semi").isEmpty():
            return chain
        chain = stored(chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def variant_groups(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """For every word of a vocabulary (``word``, ``n``) the spelling it is a variant of.

    ``form`` is the near word with the largest count ``form_n`` (the first by code
    point in a tie) if that is at least ``dominance`` times the word's own; else
    both are null. ``root`` is where following the forms ends, the word itself if it has
    none, and ``n_near`` counts the near words. Null words are left out.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    rows = words.join(near, "word", "left")
    common = -F.col("best.less") >= dominance * F.col("n")
    rows = stored(
        rows.select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling groups of all words of at least six letters that occur at least five times in ``docs``."""
    return variant_groups(vocabulary(long_words(docs)))

"""Spelling groups against a comparison of all words with each other."""

import random
import re
from collections import Counter

from rows import frame, odd_texts

from zonecraft.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups_of(counts: dict[str, int]) -> dict[str, tuple]:
    forms = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_edit(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 5 * n else None
        forms[word] = (form, len(near), counts[form] if form else None)
    out = {}
    for word in counts:
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out[word] = (forms[word][0], root, counts[word], *forms[word][1:])
    return out


def misspelled(rng: random.Random, word: str) -> str:
    i = rng.randrange(len(word))
    return word[:i] + rng.choice(["", "é", "o", word[i] * 2]) + word[i + rng.choice([0, 1]) :]


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    letters = "aeinorst" + "éÀ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(60)]
    # Misspellings of them, each round much rarer than the one before.
    words += [misspelled(rng, w) for w in words] + [misspelled(rng, misspelled(rng, w)) for w in words]
    texts = {k: " ".join(rng.choices(words, [8.0 ** -(i // 60) for i in range(180)], k=4000)) for k in range(8)}
    texts |= {20: "Éclairs éclairs ECLAIRS eclairs. " * 6, 21: "house-boats" * 9} | odd_texts()
    found = {r["word"]: tuple(r)[1:] for r in sv.spelling_variants(frame(spark, texts)).collect()}
    runs = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(w for w in runs if len(w) >= 6).items() if n >= 5}
    expected = groups_of(counts)
    assert found == expected


def test_ties_go_to_the_first_word(spark):
    rows = [("abcdef", 1), ("abcdeg", 50), ("abcde", 50), ("zbcdef", 4), (None, 9)]
    found = {r["word"]: (r["form"], r["n_near"]) for r in sv.variant_groups(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert found == {"abcdef": ("abcde", 3), "abcdeg": (None, 2), "abcde": (None, 2), "zbcdef": (None, 1)}


def test_forms_are_followed_to_the_last(spark):
    """Ten spellings, each with one more letter and eight times as common."""
    spellings = ["letter" + "s" * k for k in range(10)]
    rows = spark.createDataFrame([(w, 8**k) for k, w in enumerate(spellings)], "word string, n long")
    found = {r["word"]: (r["form"], r["root"]) for r in sv.variant_groups(rows).collect()}
    assert found == {w: (after, spellings[-1]) for w, after in zip(spellings, spellings[1:] + [None])}


def test_no_documents(spark):
    assert sv.spelling_variants(frame(spark, {})).count() == 0

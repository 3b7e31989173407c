"""Near duplicates, repeated passages and benchmark items against brute force."""

import random
import re
from collections import Counter

import numpy as np
from rows import frame, odd_texts, prose

from zonecraft.llm import benchmark_overlap, near_duplicates, repeated_passages, words
from zonecraft.llm.components import components


def runs(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()


def changed(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = f"changed{p}"
    return " ".join(words)


def similar_groups(texts: dict[int, str | None]) -> dict[int, int]:
    root, sets = {i: i for i in texts}, {i: runs(t) for i, t in texts.items()}
    for a in sorted(texts):
        for b in sorted(texts):
            x, y = sets[a], sets[b]
            if a < b and x and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates_match_brute_force(spark):
    base, long = prose(1, 120), prose(2, 3000)
    texts = {k: prose(k + 100, 80 + k) for k in range(20)} | {
        30: base, 31: base.upper() + "!", 32: changed(base, 60), 33: changed(base, 60, 20), 34: changed(base, 10, 35, 60, 90, 110),
        40: long, 41: changed(long, *range(0, 3000, 150)), 50: "a b", 51: "a b", 52: "a c",
    }
    texts |= {60 + k: changed(base, k) for k in range(0, 40)} | odd_texts()
    del texts[None]
    root = similar_groups(texts)
    docs = frame(spark, texts)
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == root
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(root.values())


def test_long_texts_just_above_and_below_the_threshold(spark):
    # 66 changed words leave a similarity of 0.802, and 67 leave 0.799.
    texts = {10 * k: prose(k + 400, 3000) for k in range(12)}
    texts |= {i + 1: changed(t, *range(10, 10 + 40 * (66 + i // 10 % 2), 40)) for i, t in texts.items()}
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    assert found == similar_groups(texts) and len(set(found.values())) == 18


def test_copies_that_are_like_their_original_but_not_each_other(spark):
    original = prose(8, 120)
    places = [(a, b) for a in range(5, 60, 5) for b in range(60, 115, 5)]
    texts = {500: original} | {k: changed(original, *p).replace("changed", f"changed{k}x") for k, p in enumerate(places)}
    assert max(len(runs(texts[0]) & runs(texts[k])) / len(runs(texts[0]) | runs(texts[k])) for k in range(12, 22)) < 0.8
    found = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["group_id"] for r in found} == {0}


def test_all_pairs_of_a_band_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    texts = {k: prose(k + 500, 90) for k in range(30)}
    texts |= {30 + k: changed(texts[k], 40) for k in range(0, 30, 3)} | {60 + k: changed(texts[k], 10, 20, 60, 70) for k in range(0, 30, 5)}
    described = frame(spark, texts).select("doc_id", near_duplicates.signature_of("text").alias("s")).select("doc_id", "s.runs")
    members = described.selectExpr("doc_id", "length(runs) AS size", "array(7L) AS bands")
    roots = spark.createDataFrame([(30, 0), (6, 3)], "node long, root long")
    links = near_duplicates.missing_links(members, roots, described, 0.8)
    found = {r["node"]: r["root"] for r in components(links.unionByName(roots.toDF("a", "b"))).collect()}
    wanted = similar_groups(texts)
    wanted = {i: 3 if r == 6 else r for i, r in wanted.items()}
    assert found == {i: r for i, r in wanted.items() if i != r}


def test_rows_without_id_are_kept(spark):
    kept = near_duplicates.without_near_duplicates(frame(spark, {1: "some words here", None: "some words here"}))
    assert kept.count() == 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {k: 100 for k in range(101, 160)}


def test_repeated_passages_match_brute_force(spark):
    size, shared = 35, prose(5, 60)
    texts = {k: prose(k + 200, 90) for k in range(8)} | {
        20: f"{prose(30, 12)}\n{shared}  {prose(31, 9)}", 21: f"{shared} tail", 22: changed(shared, 40), 23: changed(shared, 20),
        24: prose(6, 36) + " " + prose(6, 36), 25: "again " * 80, 26: prose(7, 34), 27: prose(7, 34),
    }
    texts |= odd_texts()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + size]) for w in words.values() for k in range(len(w) - size + 1))
    docs = frame(spark, texts)
    cut = repeated_passages.without_repeats(docs, size)
    assert cut.columns == [*docs.columns, "n_removed"]  # the documents have a column n_words of their own
    for row in cut.collect():
        own = words[row["doc_id"]]
        gone = {k + j for k in range(len(own) - size + 1) if seen[tuple(own[k : k + size])] > 1 for j in range(size)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") == [w for k, w in enumerate(own) if k not in gone]
        if not gone:
            assert row["text"] == texts[row["doc_id"]]


def test_benchmark_items_match_brute_force(spark):
    items = {k: prose(k + 300, n) for k, n in enumerate((3, 6, 9, 14, 25, 40, 80, 200))} | {50: None, 51: ""}
    texts = {k: f"{prose(k, 400)}. {item} {prose(k + 50, 700)}" for k, item in items.items() if item}
    texts |= {100 + k: f"{prose(k, 40)} {changed(item, len(item.split()) // 2)}" for k, item in items.items() if item}
    texts |= {200: prose(9, 500)} | odd_texts()
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlap.contained_items(frame(spark, texts), benchmark).collect()}
    size = {i: min(len(re.findall(r"[^\W_]+", item or "")), 5) for i, item in items.items()}
    wanted = {(d, i) for d, t in texts.items() for i, item in items.items() if size[i] and len(runs(item) & runs(t, size[i])) >= 0.8 * len(runs(item))}
    assert found == wanted and len(found) >= 8
    left = benchmark_overlap.without_benchmark_items(frame(spark, texts), benchmark)
    assert {r["doc_id"] for r in left.collect()} == set(texts) - {d for d, _ in wanted}


def test_short_items_are_found_inside_longer_documents(spark):
    items = {1: "Bright", 2: "river stone", 3: "Stone, house!", 4: "garden the window letter", 5: "river stone", 6: "house river"}
    texts = {1: "a river stone house under a bright sky, a river stone", 2: "near the garden the window letter lay", 3: "stone", 4: "river", 5: "stone house"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in benchmark_overlap.contained_items(frame(spark, texts), benchmark).collect()]
    assert sorted(found) == [(1, 1), (1, 2), (1, 3), (1, 5), (2, 4), (5, 3)]


def test_items_are_found_in_any_order_of_their_runs(spark):
    """Documents of overlapping excerpts, in random order, that hold at least 80 % of an item's runs."""
    words = [f"w{k}" for k in range(104)]
    rng, texts = random.Random(6), {}
    for k in range(60):
        cuts = sorted(rng.sample(range(100), rng.randint(5, 20)))
        parts = [words[a : b + 4] for a, b in zip([0, *cuts], [*cuts, 100])]
        rng.shuffle(parts)
        texts[k] = " ".join(f"{' '.join(p)} x{k}y{n}" for n, p in enumerate(parts) if n or k % 2)
    runs = {tuple(words[k : k + 5]) for k in range(100)}
    expected = set()
    for k, text in texts.items():
        own = text.split()
        if len(runs & {tuple(own[n : n + 5]) for n in range(len(own))}) >= 80:
            expected.add((k, None))
    benchmark = spark.createDataFrame([(None, " ".join(words))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlap.contained_items(frame(spark, texts), benchmark).collect()}
    assert found == expected and len(found) > 20


def test_blocks_cover_all_items(spark):
    benchmark = spark.createDataFrame([(k, prose(k, 10)) for k in range(25)], "item_id long, text string")
    blocks = list(benchmark_overlap.item_blocks(benchmark, block_items=10))
    assert len(blocks) == 3 and sorted(i for b in blocks for i in b.item_ids) == list(range(25))


def test_empty_tables(spark):
    docs = frame(spark, {})
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert repeated_passages.without_repeats(docs).count() == 0
    assert benchmark_overlap.contained_items(docs, benchmark).count() == 0


def test_byte_hashes_do_not_depend_on_the_piece():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 1_000).astype(np.uint8)
    edges = np.append(np.unique(rng.integers(0, 1_000, 120)), 1_000)
    starts, ends = edges[:-1], edges[1:]
    whole = words.RangeHash(data.astype(np.uint64) + np.uint64(1))(starts, ends)
    for piece in (1, 7, 250, 1_000, 4_096):
        assert (words._byte_hashes(data, starts, ends, piece) == whole).all()
    assert len(words._byte_hashes(data[:0], starts[:0], ends[:0])) == 0

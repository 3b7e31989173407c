"""Inner equi-joins that keep both sides' columns and survive hot keys.

All joins of the pipelines are inner equi-joins that multiply rows on repeated
keys and never match a null key.  Two hazards grow with the data:

* a small side may be broadcast only when it is known to be small, so its size
  in bytes is measured first;
* one key (a shared showroom account, an instant reported by thousands of
  devices) can hold a large share of the rows of either side, or make very many
  pairs.  Such hot keys are found from per-key counts of both sides, combined
  before they are shuffled, and kept in a small table.  Their rows are joined
  apart from the others, in a grid: each row goes to one bucket of its own side
  and is copied to every bucket of the other side, so every pair meets in
  exactly one cell.

Buckets follow from the values of a row alone, and equal rows travel as one row
with a count that is spread over the buckets.  A retried task therefore repeats
the same cells, and a key made of one repeated row is split like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JoinPolicy:
    """Sizes that decide the physical shape of a join."""

    # Largest size of a side that is sent whole to every executor.
    broadcast_max_bytes: int = 64 * 1024 * 1024
    # Rows of one key that a task may hold of either side.
    task_rows: int = 1_000_000
    # Pairs of one key that a task may make.
    task_pairs: int = 50_000_000


DEFAULT_POLICY = JoinPolicy()

# Groups of keys that are counted in search of hot ones.
KEY_GROUPS = 1 << 20


def row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row in memory: 8 bytes a column plus its texts."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
    return size


def fits_broadcast(df: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> bool:
    """True when all rows of ``df`` together stay within the broadcast size."""
    total = df.agg(F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes")).first()["bytes"]
    return total <= policy.broadcast_max_bytes


def _as_list(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def _not_null(keys: list[str]) -> Column:
    return _all([F.col(k).isNotNull() for k in keys])


def _equal(left: list[str], right: list[str]) -> Column:
    return _all([F.col(a) == F.col(b) for a, b in zip(left, right)])


def _hot_names(keys: list[str]) -> list[str]:
    return [f"__hot{i}" for i in range(len(keys))]


def _buckets(rows: str, others: str, policy: JoinPolicy) -> Column:
    """Buckets for ``rows`` rows of a key that meet ``others`` rows.

    When both sides are heavy each is cut to the square root of the pairs a
    task may make, which copies the fewest rows; a light side stays whole.
    """
    even = F.lit(float(policy.task_pairs) ** 0.5)
    share = F.greatest(even, F.lit(float(policy.task_pairs)) / F.greatest(F.col(others), F.lit(1)))
    most = F.greatest(F.least(F.lit(float(policy.task_rows)), share), F.lit(1.0))
    return F.greatest(F.ceil(F.col(rows) / most), F.lit(1)).cast("long")


def hot_keys(
    big: DataFrame,
    small: DataFrame,
    big_keys: str | list[str],
    small_keys: str | list[str],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Keys too heavy for one task, with the buckets that each side needs.

    A key is hot when either side has more than ``task_rows`` rows of it or
    both together make more than ``task_pairs`` pairs.  Columns: ``__hot0``...
    for the key, ``__big_buckets`` and ``__small_buckets``.

    Keys are first counted in a fixed number of groups.  Only keys of groups that
    are large enough to hold a hot one are then counted by themselves, so a task
    needs no room for every key, of which there can be nearly as many as rows.
    """
    big_keys, small_keys = _as_list(big_keys), _as_list(small_keys)
    names = _hot_names(big_keys)

    def keyed(df: DataFrame, keys: list[str], in_big: int) -> DataFrame:
        counts = [F.lit(n).cast("long").alias(name) for n, name in ((in_big, "__b"), (1 - in_big, "__s"))]
        return df.where(_not_null(keys)).select(*[F.col(k).alias(n) for k, n in zip(keys, names)], *counts)

    rows = keyed(big, big_keys, 1).union(keyed(small, small_keys, 0))
    sums = [F.sum(n).alias(n) for n in ("__b", "__s")]
    group = F.pmod(F.xxhash64(*names), F.lit(KEY_GROUPS))
    # one side of a hot key has more rows than this
    least = min(policy.task_rows, policy.task_pairs**0.5)
    crowded = rows.groupBy(group.alias("__group")).agg(*sums).where(F.greatest("__b", "__s") > least).select("__group")
    both = rows.join(F.broadcast(crowded), group == F.col("__group"), "left_semi").groupBy(*names).agg(*sums)
    heavy = (
        (F.col("__b") > policy.task_rows)
        | (F.col("__s") > policy.task_rows)
        | (F.col("__b").cast("double") * F.col("__s") > policy.task_pairs)
    )
    return both.where(heavy).select(
        *names,
        _buckets("__b", "__s", policy).alias("__big_buckets"),
        _buckets("__s", "__b", policy).alias("__small_buckets"),
    )


def _spread(df: DataFrame, keys: list[str], hot: DataFrame, side: str, other: str) -> DataFrame:
    """Hot rows of one side, dealt into its buckets and copied to the other's.

    Equal rows are counted first; their number is divided over the buckets.
    Adds ``__<side>_cell``, ``__<side>_copy`` and ``__<side>_times``.
    """
    own, others = f"__{side}_buckets", f"__{other}_buckets"
    rows = df.join(hot, _equal(keys, _hot_names(keys))).groupBy(*df.columns, own, others).agg(
        F.count(F.lit(1)).alias("__n")
    )
    part = F.ceil(F.col("__n") / F.col(own)).cast("long")
    dealt = rows.withColumn("__part", part).withColumn(
        "__i", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("__n") / F.col("__part")) - 1))
    )
    start = F.pmod(F.xxhash64(*df.columns), F.col(own))
    return dealt.select(
        *df.columns,
        F.pmod(start + F.col("__i"), F.col(own)).alias(f"__{side}_cell"),
        F.least(F.col("__part"), F.col("__n") - F.col("__i") * F.col("__part")).alias(f"__{side}_times"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(f"__{side}_copy"),
    )


def _grid_join(big: DataFrame, small: DataFrame, big_keys: list[str], small_keys: list[str], hot: DataFrame) -> DataFrame:
    """All pairs of the hot keys."""
    cell = (F.col("__big_cell") == F.col("__small_copy")) & (F.col("__big_copy") == F.col("__small_cell"))
    pairs = _spread(big, big_keys, hot, "big", "small").join(
        _spread(small, small_keys, hot, "small", "big"), _equal(big_keys, small_keys) & cell
    )
    columns = big.columns + small.columns
    one = F.lit(1).cast("long")
    repeated = pairs.select(*columns, "__small_times", F.explode(F.sequence(one, F.col("__big_times"))).alias("__r"))
    return repeated.select(*columns, F.explode(F.sequence(one, F.col("__small_times"))).alias("__r")).select(*columns)


def equi_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: str | list[str],
    small_keys: str | list[str],
    *,
    policy: JoinPolicy = DEFAULT_POLICY,
    small_bound: DataFrame | None = None,
    big_keys_from: DataFrame | None = None,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join ``big`` and ``small`` on equal keys.

    Returns ``big``'s columns followed by ``small``'s.  The two sides must not
    share column names (rename with :func:`prefix_columns` first).  Null keys
    never match.  ``small`` is broadcast only when its rows take at most
    ``policy.broadcast_max_bytes``; otherwise both sides are shuffled on the
    keys, and hot keys are joined in a grid.  ``small_bound``, a frame at least
    as large as ``small`` that is cheaper to compute, can stand in for it in the
    size check, and ``big_keys_from``, a frame with at least as many rows of each key as
    ``big``, for ``big`` in the search for hot keys.  ``counted``, two frames with the key columns of either side that
    are cheaper to compute than the sides, makes the join plan itself from them alone:
    their hot keys stand in for those of the sides, and no side is measured, so
    only Spark itself broadcasts one that turns out small.  The table of hot keys is kept in the session's checkpoint
    folder; it steers only where rows meet, never which rows do.
    """
    big_keys, small_keys = _as_list(big_keys), _as_list(small_keys)
    overlap = set(big.columns) & set(small.columns)
    if overlap:
        raise ValueError(f"join sides share column names: {sorted(overlap)}")
    big, small = big.where(_not_null(big_keys)), small.where(_not_null(small_keys))
    equal = _equal(big_keys, small_keys)
    if counted is None and fits_broadcast(small if small_bound is None else small_bound, policy):
        return big.join(F.broadcast(small), equal)
    hot = hot_keys(*(counted or (big if big_keys_from is None else big_keys_from, small)), big_keys, small_keys, policy).checkpoint()
    if hot.isEmpty():
        return big.join(small, equal)
    if fits_broadcast(hot, DEFAULT_POLICY):
        hot = F.broadcast(hot)
    names = _hot_names(big_keys)
    rest = big.join(hot, _equal(big_keys, names), "left_anti").join(
        small.join(hot, _equal(small_keys, names), "left_anti"), equal
    )
    return rest.unionByName(_grid_join(big, small, big_keys, small_keys, hot))


def among(rows: DataFrame, keys: list[str], wanted: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """``rows`` whose ``keys`` equal some row of ``wanted``, and perhaps a few others.

    Keys are compared by a 64-bit hash, so even a long list of them is small enough to
    go to the rows.  It only thins out ``rows`` for a step that compares the keys themselves.
    """
    hashes = wanted.select(F.xxhash64(*wanted.columns).alias("__hash")).distinct().checkpoint()
    if fits_broadcast(hashes, policy):
        hashes = F.broadcast(hashes)
    return rows.join(hashes, F.xxhash64(*keys) == F.col("__hash"), "left_semi")


SPAN = "__span"
SPAN_MS = 128


def time_spans(df: DataFrame, time: str, within: int = 0) -> DataFrame:
    """``df`` with the ``__span`` of 128 milliseconds that each row's ``time`` lies in.

    With ``within``, a number of milliseconds below 128, a row near the edge of its span
    is copied to the next one too, so it shares a span with every time that is so close.
    Rows of two tables that are near in time thus meet by equality, each pair once, if only
    one table is copied; the distance itself is then checked pair by pair.
    """
    if not 0 <= within < SPAN_MS:
        raise ValueError(f"times are compared within 0 to {SPAN_MS - 1} ms, not {within}")
    at = F.col(time)
    # the first and last times have no neighbours beyond them
    ends = [F.coalesce(F.try_subtract(at, F.lit(within)), at), F.coalesce(F.try_add(at, F.lit(within)), at)]
    spans = [F.shiftright(end, SPAN_MS.bit_length() - 1) for end in ends]
    return df.withColumn(SPAN, F.explode(F.array_distinct(F.array(*spans))) if within else spans[0])


def prefix_columns(df: DataFrame, prefix: str, keep: list[str] | None = None) -> DataFrame:
    """Rename every column to ``prefix + name`` except those in ``keep``."""
    keep = keep or []
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def key_counts(df: DataFrame, key: str | Column, name: str) -> DataFrame:
    """Rows per non-null key, pre-aggregated before the shuffle."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(k.isNotNull()).groupBy(k.alias("key")).agg(F.count(F.lit(1)).alias(name))

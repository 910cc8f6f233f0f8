"""Skew-resistant joins and per-group limits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from readspark.scratch import SizedDataFrame, measure
from readspark.session import get_broadcast_threshold, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 64
_SAMPLE_ROWS_PER_PARTITION = 10_000
_BITMAP_PAGE_BYTES = 4096
_BITS_PER_KEY = 32
_SAMPLE_STEPS = 1 << 40

# Salt grid cells are hash-partitioned, so each must be smaller than a partition's share of the work to balance the load.
_CELLS_PER_SHARE = 4

type Gather = Callable[[DataFrame], DataFrame]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    samples: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) shuffle join, salting hot keys across a grid of tasks.

    Adaptive query execution splits partitions that are large in bytes. It cannot detect a key that
    is moderate on both sides but explodes when joined, such as a seed in a repeat. Both sides are
    therefore counted per hash bucket first. A bucket with more than one partition's share of the
    work is salted on both sides, and each pair of salt values is joined independently. The counts
    only determine the number of salts, so cheaper `samples` of the two sides may be counted
    instead.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    bucket_sql = f"pmod(xxhash64({', '.join(on)}), {_BUCKETS_PER_PARTITION * n_partitions}) AS _bucket"
    left_sample, right_sample = samples or (left, right)
    bucketed = left_sample.selectExpr(bucket_sql, "true AS _left").union(
        right_sample.selectExpr(bucket_sql, "false")
    )
    bucket_counts = measure(
        bucketed.groupBy("_bucket").agg(
            expr("greatest(double(count_if(_left)), 1) AS n_left"),
            expr("greatest(double(count_if(NOT _left)), 1) AS n_right"),
        ),
        work="sum(n_left * n_right)",
        heaviest="max(n_left * n_right)",
    )
    if (
        not bucket_counts.n_rows
        or bucket_counts.facts["heaviest"] <= bucket_counts.facts["work"] / n_partitions
    ):
        return left.join(right.hint("merge"), list(on), how)

    work_per_partition = f"double('{bucket_counts.facts['work'] / n_partitions}')"
    # A left join can only detect an unmatched row if it sees all right rows for the key, so the right side is not split.
    left_salts_sql = (
        "least(ceil(sqrt(cells * n_left / n_right)), cells)"
        if how == "inner"
        else "cells"
    )
    salt_counts = measure(
        bucket_counts.rows.filter(f"n_left * n_right > {work_per_partition}")
        .selectExpr(
            "*",
            f"ceil({_CELLS_PER_SHARE} * n_left * n_right / {work_per_partition}) AS cells",
        )
        .selectExpr("*", f"{left_salts_sql} AS _lefts")
        .selectExpr("_bucket", "_lefts", "ceil(cells / _lefts) AS _rights")
    )

    def add_salt(rows: DataFrame, side: str, other: str) -> DataFrame:
        columns = [f"`{name}`" for name in rows.columns]
        return (
            rows.selectExpr("*", bucket_sql)
            .join(salt_counts.lookup, "_bucket", "left")
            .selectExpr(
                *columns,
                f"pmod(hash({', '.join(columns)}), coalesce(_{side}s, 1)) AS _{side}_lane",
                f"explode(sequence(0L, coalesce(_{other}s, 1) - 1)) AS _{other}_lane",
            )
        )

    salt_cols = ["_left_lane", "_right_lane"]
    salted_right = add_salt(right, "right", "left").hint("merge")
    return (
        add_salt(left, "left", "right")
        .join(salted_right, [*on, *salt_cols], how)
        .drop(*salt_cols)
    )


def broadcast_or_salted_join(
    rows: DataFrame, other: SizedDataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the measured size of `other` is small, and a salted shuffle join otherwise."""
    if other.is_small:
        return rows.join(other.lookup, list(on), how)
    fraction = _get_sample_fraction(other)
    return salted_join(
        rows,
        other.rows,
        on,
        how,
        (rows.sample(fraction, 0), other.rows.sample(fraction, 0)),
    )


def join_shuffled_rows(
    rows: DataFrame, other: SizedDataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `broadcast_or_salted_join`, materializing `rows` if counting them would rerun upstream shuffles."""
    return broadcast_or_salted_join(
        rows if other.is_small else measure(rows).rows, other, on
    )


def join_on_text(
    rows: DataFrame, other: SizedDataFrame, text_col: str, how: str = "inner"
) -> DataFrame:
    """Run `broadcast_or_salted_join` on a long text column, shuffling its digest, and the text only if used downstream."""
    if other.is_small:
        return broadcast_or_salted_join(rows, other, [text_col], how)
    digest_sql = f"unhex(md5({text_col})) AS _digest"
    hashed_other = other.bounding(other.rows.selectExpr("*", digest_sql).drop(text_col))
    joined = broadcast_or_salted_join(
        rows.selectExpr("*", digest_sql), hashed_other, ["_digest"], how
    )
    return joined.select(
        text_col,
        *[name for name in joined.columns if name not in (text_col, "_digest")],
    )


def join_distinct(
    rows: DataFrame, other: SizedDataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `broadcast_or_salted_join` against the distinct rows of `other`.

    If a key is hot, these are sampled by a row hash that duplicates share, so sampling only shuffles keys and hashes.
    """
    deduplicated = other.rows.distinct()
    if other.is_small:
        return broadcast_or_salted_join(rows, other.bounding(deduplicated), on)
    if _is_balanced(other, on):
        return _join_without_recompute(rows, other, on, lambda df: df.distinct())
    fraction = _get_sample_fraction(other)
    hashed = other.rows.selectExpr(*on, f"pmod(xxhash64(*), {_SAMPLE_STEPS}) AS _hash")
    sample = hashed.filter(f"_hash < {int(fraction * _SAMPLE_STEPS)}").distinct()
    return salted_join(
        rows, deduplicated, on, samples=(rows.sample(fraction, 0), sample)
    )


def join_gathered(
    rows: DataFrame, other: SizedDataFrame, on: Sequence[str], gather: Gather
) -> DataFrame:
    """Aggregate `other` per key with `gather`, then run an inner `broadcast_or_salted_join` against the result.

    Both steps share one shuffle unless a key is hot, in which case its rows are reduced before the shuffle.
    """
    if other.is_small or not _is_balanced(other, on):
        return broadcast_or_salted_join(rows, other.deriving(gather(other.rows)), on)
    return _join_without_recompute(rows, other, on, gather)


def _join_without_recompute(
    rows: DataFrame, other: SizedDataFrame, on: Sequence[str], gather: Gather
) -> DataFrame:
    fraction = _get_sample_fraction(other)
    samples = rows.sample(fraction, 0), other.rows.sample(fraction, 0)
    return salted_join(rows, gather(other.rows.repartition(*on)), on, samples=samples)


def _is_balanced(table: SizedDataFrame, on: Sequence[str]) -> bool:
    """Check on a sample that no key has more than one partition's share of the rows."""
    key_counts = table.rows.sample(_get_sample_fraction(table), 0).groupBy(*on).count()
    max_count, total = key_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    return max_count * get_shuffle_partitions(table.rows.sparkSession) <= total


def _get_sample_fraction(table: SizedDataFrame) -> float:
    return min(
        1.0,
        _SAMPLE_ROWS_PER_PARTITION
        * get_shuffle_partitions(table.rows.sparkSession)
        / table.n_rows,
    )


def join_sparse(
    rows: DataFrame, other: SizedDataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi `broadcast_or_salted_join`, dropping most unmatched `rows` before the shuffle."""
    if not other.is_small:
        key_hash_sql = (
            f"xxhash64({', '.join(f'string({name})' for name in on)}) AS _key"
        )
        rows = bitmap_prefilter(
            rows.selectExpr("*", key_hash_sql),
            other.rows.selectExpr(key_hash_sql),
            "_key",
            other.n_rows,
        ).drop("_key")
    return broadcast_or_salted_join(rows, other, on, how)


def anti_join_by_key(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti join wide `rows` that mostly match, comparing only the keys to avoid shuffling the matching rows."""
    unmatched_keys = measure(
        rows.select(key).distinct().join(other.select(key), key, "left_anti")
    )
    return join_sparse(rows, unmatched_keys, [key], "left_semi").unionByName(
        rows.filter(f"{key} IS NULL")
    )


def join_stream(
    stream: DataFrame, other: SizedDataFrame, on: Sequence[str], lanes: int = 16
) -> DataFrame:
    """Like `broadcast_or_salted_join`, but a stream cannot be counted up front, so every key gets `lanes` salt values."""
    if other.is_small:
        return stream.join(other.lookup, list(on))
    salted = stream.selectExpr("*", f"int(pmod(xxhash64(*), {lanes})) AS _lane")
    replicated = other.rows.selectExpr(
        "*", f"explode(sequence(0, {lanes - 1})) AS _lane"
    )
    return salted.join(replicated.hint("merge"), [*on, "_lane"]).drop("_lane")


def bitmap_prefilter(
    rows: DataFrame, other: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Drop most rows whose hashed bigint `key` is not among the `n_keys` keys of `other`.

    The keys are broadcast as a blocked Bloom filter capped at the broadcast threshold. Matching rows
    are always kept. If the bitmap would be too saturated to help, `rows` is returned unchanged. Each
    key sets two bits in one page, which gives far fewer false positives than a single bit.
    """
    page_bits = 8 * _BITMAP_PAGE_BYTES
    n_pages = min(
        _BITS_PER_KEY * n_keys // page_bits + 1,
        get_broadcast_threshold(rows.sparkSession) // _BITMAP_PAGE_BYTES,
    )
    if 2 * n_keys >= n_pages * page_bits:
        return rows
    page_sql = f"pmod({key} div {page_bits}, {n_pages}) AS _page"
    bit_positions = [
        f"int({hash_sql} & {page_bits - 1})" for hash_sql in (key, f"xxhash64({key})")
    ]
    # An array of 64-bit words is probed in place, whereas a binary page would be copied for every row.
    word_sql = "bigint(conv(hex(substr(_bytes, _at, 8)), 16, -10))"
    bitmap = (
        other.selectExpr(
            page_sql, f"explode(array({', '.join(bit_positions)})) AS _bit"
        )
        .groupBy("_page")
        .agg(expr("bitmap_construct_agg(_bit) AS _bytes"))
        .selectExpr(
            "_page",
            f"transform(sequence(1, {_BITMAP_PAGE_BYTES}, 8), _at -> {word_sql}) AS _words",
        )
    )
    # The words are big-endian.
    bit_checks = [
        f"bit_get(_words[shiftright({bit}, 6)], ({bit} & 63) ^ 56) = 1"
        for bit in bit_positions
    ]
    with_bitmap = rows.selectExpr("*", page_sql).join(broadcast(bitmap), "_page")
    return with_bitmap.filter(" AND ".join(bit_checks)).select(*rows.columns)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "hit_rank",
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so hot groups are truncated on the map side.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {limit}")


def top_n_with_overflow_flag(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Like `top_n_per_group`, adding a `crowded` flag for groups that had more than `limit` rows."""
    overflow_sql = (
        f"count(*) OVER (PARTITION BY {', '.join(keys)}) > {limit} AS crowded"
    )
    ranked = top_n_per_group(rows, keys, order_by, limit + 1)
    return ranked.selectExpr("*", overflow_sql).filter(f"hit_rank <= {limit}")


def cross_join_experiments(
    genes: DataFrame, gene_key: str, experiments: DataFrame
) -> DataFrame:
    """Cross join genes and experiments into a dense matrix with the columns of both inputs.

    Genes are salted and the experiments are replicated for each salt value, so the work is
    distributed evenly across the cluster and neither input has to fit in one task.
    """
    n_salts = get_shuffle_partitions(genes.sparkSession)
    salted = genes.selectExpr("*", f"pmod(hash({gene_key}), {n_salts}) AS _lane")
    replicated = experiments.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS _lane"
    )
    return salted.join(replicated.hint("merge"), "_lane").drop("_lane")


def fingerprint(*columns: str) -> str:
    """Build aggregate SQL for an order-independent 128-bit hash of a set of distinct rows, without collecting them."""
    hashes = [
        f"hex(bit_xor(xxhash64({seed}, {', '.join(columns)})))" for seed in (1, 2)
    ]
    return f"concat_ws('-', {', '.join(hashes)})"


def build_equivalence_classes(
    members: DataFrame,
    scope_cols: Sequence[str],
    owner_cols: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Collapse owners with identical member sets within a scope into one weighted equivalence class.

    `members` must have distinct rows; the columns outside `scope_cols` and `owner_cols` identify a
    member. The result replaces `owner_cols` with `set_id`, `set_size` and `n_owners`. `weight` is a
    SQL expression over an owner's columns that gives its contribution to `n_owners`.
    """
    owner_key = [*scope_cols, *owner_cols]
    member_cols = [name for name in members.columns if name not in owner_key]
    members = measure(members).rows
    classes = (
        members.groupBy(*owner_key)
        .agg(
            expr(f"{fingerprint(*scope_cols, *member_cols)} AS set_id"),
            expr("count(*) AS set_size"),
        )
        .groupBy("set_id", "set_size")
        .agg(
            expr(f"sum({weight}) AS n_owners"),
            F.min(struct(*owner_key)).alias("_example"),
        )
        .select("_example.*", "set_id", "set_size", "n_owners")
    )
    return broadcast_or_salted_join(members, measure(classes), owner_key).drop(
        *owner_cols
    )

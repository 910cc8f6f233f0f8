"""Drawing a training mixture from sources of very different sizes, with built-in functions only.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mixture,
and 0 makes all sources equal. Each source is then read in blocks, in a new order in every epoch,
until its part of the token budget is used up.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from readspark.errors import OptionError
from readspark.operators.numbering import with_running_totals
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import SizedDataFrame, materialize, measure

_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4
_TOLERANCE = 1e-12
_ADDED_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "block", "progress")


@dataclass(frozen=True)
class MixingTarget:
    """The mixture is flattened until it reaches `entropy` or would repeat a source too often.

    `entropy` is a share of that of equal weights, and `max_epochs` limits how often any source is
    read. Either may be None. `budget` is the number of tokens to draw, by default all there are.
    """

    entropy: float | None = 0.95
    max_epochs: float | None = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise OptionError("entropy must be a share between 0 and 1")
        if any(
            value is not None and value <= 0
            for value in (self.max_epochs, self.budget, self.block_tokens)
        ):
            raise OptionError("max_epochs, budget and block_tokens must be positive")


def word_count(text: Column) -> Column:
    """The words between ASCII white space, to stand in for tokens. A null text has none."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_weights(
    sources: DataFrame, goal: MixingTarget = MixingTarget()
) -> DataFrame:
    """To one row per source with its positive `source_tokens`, add `exponent`, `weight` and `budget`.

    A natural mixture that already has the entropy is left as it is. A budget that even the natural
    mixture cannot fill within `max_epochs` is refused.
    """
    sizes = measure(sources, total="sum(source_tokens)", smallest="min(source_tokens)")
    total = sizes.facts["total"] or 1
    budget = goal.budget or total
    exponent, scale = (
        _bisect_exponent(sizes, budget, goal) if sizes.n_rows else (1.0, 1.0)
    )
    weight = F.pow(col("source_tokens") / total, exponent) / scale
    return sizes.rows.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _bisect_exponent(
    sizes: SizedDataFrame, budget: int, goal: MixingTarget
) -> tuple[float, float]:
    """The lowest exponent that keeps to the goal, and the sum of the shares raised to it.

    Both the entropy and the epochs of the smallest source fall as the exponent rises. One pass
    over the sources evaluates every midpoint that the next few halvings can visit.
    """
    total = sizes.facts["total"]
    smallest = sizes.facts["smallest"]
    max_entropy = (
        math.inf if goal.entropy is None else goal.entropy * math.log(sizes.n_rows)
    )
    max_epochs = goal.max_epochs or math.inf
    if budget > max_epochs * total:
        raise OptionError(
            f"{total} tokens cannot fill a budget of {budget} in {max_epochs} epochs"
        )

    def keeps_to_goal(point) -> bool:
        entropy = math.log(point.scale) - point.exponent * point.log_sum / point.scale
        epochs = (smallest / total) ** point.exponent / point.scale * budget / smallest
        return entropy <= max_entropy + _TOLERANCE and epochs <= max_epochs + _TOLERANCE

    shares = sizes.rows.select((col("source_tokens") / total).alias("share"))
    low = 0.0
    width = 1.0
    n_points = 1 << _BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        width /= n_points
        exponents = f"explode(transform(sequence(0, {n_points}), at -> {low}D + at * {width}D)) AS exponent"
        sums = expr("sum(pow(share, exponent)) AS scale"), expr(
            "sum(pow(share, exponent) * ln(share)) AS log_sum"
        )
        points = sorted(
            shares.selectExpr("share", exponents)
            .groupBy("exponent")
            .agg(*sums)
            .collect()
        )
        found = bisect_left(points, True, hi=n_points, key=keeps_to_goal)
        if found == 0:
            break
        low = points[found - 1].exponent
    return points[found].exponent, points[found].scale


def mix_sources(
    documents: DataFrame,
    source: Column,
    tokens: Column | None = None,
    goal: MixingTarget = MixingTarget(),
) -> DataFrame:
    """One row for each time that a document is drawn. Sorted by `progress`, they are the training order.

    To the columns of `documents` this adds the document's `n_tokens` (`tokens`, by default its
    words), the `exponent` and the `weight` of its source, and the `epoch`, `block` and `progress` of
    the draw. Progress runs from 0 to 1 in every source, so any prefix of the order has the mixture.
    Each source meets its budget to within half a document, and the draws of its documents differ by
    at most one. The result depends on ids and the seed, not on the order or partitions of the rows.

    Documents without tokens, such as null and empty texts, are never drawn, and long ones are drawn
    whole. A null source is a source of its own. Rows of a source that share an id, a null one too,
    are drawn together. Input columns with the name of an added one are replaced. No documents give
    no rows.
    """
    described = [
        struct(source.alias("name")).alias("source"),
        xxhash64(lit(goal.seed), "doc_id").alias("lot"),
        (word_count(col("text")) if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens"),
    ]
    units = materialize(documents.select(*described)).filter("n_tokens > 0")
    n_blocks = f"shiftleft(1L, int(ceil(log2(greatest(source_tokens / {goal.block_tokens}, 1))))) AS n_blocks"
    sources = units.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    weights = measure(compute_source_weights(sources, goal).selectExpr("*", n_blocks))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(rows, weights, ["source"]).withColumn(
            "block", expr("pmod(lot, n_blocks)")
        )

    carried = [
        f"`{name.replace('`', '``')}`"
        for name in documents.drop(*_ADDED_COLUMNS).columns
    ]
    return (
        in_blocks(documents.select(struct(*carried).alias("document"), *described))
        .join(
            measure(_build_epoch_schedule(in_blocks(units), goal.seed)).lookup,
            ["source", "block"],
        )
        .selectExpr(
            "*", "inline(filter(turns, turn -> n_tokens > 0 AND lot <= turn.last_lot))"
        )
        .select("document.*", *_ADDED_COLUMNS)
    )


def _build_epoch_schedule(units: DataFrame, seed: int) -> DataFrame:
    """The `turns` of each block: its epochs, each with its progress and the last lot that is drawn."""
    blocks = units.groupBy(
        "source", "block", "n_blocks", "budget", "source_tokens"
    ).agg(F.sum("n_tokens").alias("block_tokens"))
    # Multiplying by an odd number and adding another permutes a power of two of blocks.
    factor, shift = (
        f"pmod(xxhash64({seed}, {part}, source, epoch), n_blocks)" for part in (1, 2)
    )
    permuted = (
        measure(blocks)
        .rows.filter("budget > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((budget - 1) div source_tokens))) AS epoch"
        )
        .selectExpr(
            "*",
            f"epoch * n_blocks + pmod(block * ({factor} | 1) + {shift}, n_blocks) AS slot",
        )
    )
    turns = measure(
        with_running_totals(permuted, ["source"], "slot", used=("sum", "block_tokens"))
        .selectExpr("*", "budget - (used - block_tokens) AS room")
        .filter("room > 0")
        .selectExpr(
            "source",
            "block",
            "epoch",
            "room",
            "room < block_tokens AS is_cut",
            "(budget - room + least(room, block_tokens) / 2) / budget AS progress",
        )
    ).rows
    turn = ["source", "block", "epoch", "progress"]
    cut = (
        units.join(measure(turns.filter("is_cut")).lookup, ["source", "block"])
        .groupBy(*turn, "room", "lot")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .selectExpr(
            "*",
            "sum(n_tokens) OVER (PARTITION BY source, block ORDER BY lot) - n_tokens / 2 AS middle",
        )
        .filter("middle <= room")
        .groupBy(*turn)
        .agg(F.max("lot").alias("last_lot"))
    )
    whole = turns.filter("NOT is_cut").select(
        *turn, lit((1 << 63) - 1).alias("last_lot")
    )
    return (
        whole.unionByName(cut)
        .groupBy("source", "block")
        .agg(expr("collect_list(struct(epoch, progress, last_lot)) AS turns"))
    )

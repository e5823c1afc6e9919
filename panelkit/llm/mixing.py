"""Temperature-based source mixing within a token budget.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. Each source's documents are hashed into blocks, every epoch reads the blocks in a new
permutation, and sampling stops when the source's share of the budget is used up. A document therefore never
repeats until all others in its source have been sampled. Only block totals are sorted across a source, so
even a very large source is distributed over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelkit.functions.columns import ColumnOrName, as_column
from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.steps import store, store_keys
from panelkit.operators.joins import lookup_join

# Sources that would exceed this block count use larger blocks, which bounds the rows sorted per permutation.
MAX_BLOCKS = 1 << 20
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, token budget and epoch limit for a source mix.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` of all tokens. Weights are flattened
    until their entropy is ``entropy`` times that of a uniform distribution, as long as no source exceeds
    ``max_epochs`` epochs. With ``grow_budget``, the budget is a minimum and is raised to the maximum that
    the chosen weights allow within ``max_epochs``.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_share: float = 1.0
    budget_tokens: int | None = None
    grow_budget: bool = False

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or min(self.max_epochs, self.budget_share, self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "The entropy must be from 0 to 1, and limits must not be negative"
            )

    def budget(self, total_tokens: int) -> float:
        """Return the number of tokens to sample from a corpus of size ``total_tokens``."""
        budget = (
            self.budget_share * total_tokens
            if self.budget_tokens is None
            else self.budget_tokens
        )
        if total_tokens and budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{self.max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
            )
        return budget


def word_count(text: ColumnOrName = "text") -> Column:
    """Count whitespace-separated tokens, as a fallback when tokenizer counts are unavailable."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def mix_sources(
    docs: DataFrame,
    tokens: ColumnOrName,
    target: MixTarget = MixTarget(),
    block_tokens: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Sample documents by ``doc_id``, ``source`` and size in ``tokens``, returning one row per occurrence.

    Adds the zero-based ``epoch``; the source's target ``weight``; and ``progress``, the fraction (0 to 1) of
    the source's budget used before the document. When sorted by ``progress``, any contiguous range of the
    result has the target mix. A document is included if at least half of it fits in the budget.

    Null is treated as its own source, and rows without tokens are dropped. Duplicate rows and rows with
    null ids count as separate documents, long documents are never truncated, and empty input returns an
    empty DataFrame. All ordering is hash-based, so the result does not depend on partitioning.
    """
    # Wrap the source in a struct to make the join key null-safe.
    rows = wrap_rows(
        docs, source=struct("source"), tokens=as_column(tokens).cast("long")
    )
    content_hash = xxhash64(col("row").cast("string"))
    # Hashing the token count too spreads documents with the same id across blocks.
    sampling_hash = xxhash64(
        "row.doc_id", "tokens", when(isnull("row.doc_id"), content_hash), lit(seed)
    )
    rows = rows.withColumn("draw", sampling_hash)
    doc_sizes = store(rows.drop("row")).filter("tokens > 0")
    source_budgets = store_keys(_allocate_source_budgets(doc_sizes, target))
    block = pmod(
        "draw", least(ceil(col("source_tokens") / block_tokens), lit(MAX_BLOCKS))
    )
    doc_sizes, rows = (
        lookup_join(df, source_budgets, ["source"], "inner").withColumn("block", block)
        for df in (doc_sizes, rows)
    )
    rows_with_offsets = rows.withColumn(
        "offset", _tokens_before(["source", "block"], ["draw", content_hash])
    )
    samples = rows_with_offsets.join(
        _schedule_blocks(doc_sizes, seed).hint("merge"), ["source", "block"]
    )
    start = col("block_start") + col("offset")
    samples = samples.filter(
        (col("tokens") > 0) & (2 * start + col("tokens") <= 2 * col("budget"))
    )
    return unwrap_rows(
        samples, epoch="epoch", weight="weight", progress=start / col("budget")
    )


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Choose the sampling exponent for a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens each.

    Lowering the exponent from 1 raises both the entropy and the smallest source's epoch count, so bisection
    finds where the target entropy or the epoch limit is reached, whichever comes first.
    """
    budget = target.budget(int(sizes @ source_counts))

    def should_lower_exponent(exponent: float) -> bool:
        weights = sizes**exponent / (sizes**exponent @ source_counts)
        below_target_entropy = -(
            weights * np.log(weights)
        ) @ source_counts < target.entropy * math.log(source_counts.sum())
        return (
            below_target_entropy
            and (budget * weights / sizes).max() <= target.max_epochs
        )

    return _bisect_lower_bound(should_lower_exponent) if len(sizes) > 1 else 1.0


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _allocate_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's ``source_tokens``, ``weight`` and ``budget``.

    Only distinct source sizes are collected to the driver; a corpus of n tokens has fewer than sqrt(2 n).
    """
    totals = store_keys(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    )
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, source_counts = (column.to_numpy() for column in histogram.columns)
    exponent = choose_exponent(sizes, source_counts, target)
    normalizer = float(sizes**exponent @ source_counts)
    weight = try_divide(F.pow("source_tokens", exponent), lit(normalizer))
    total_budget = target.budget(int(sizes @ source_counts))
    if target.grow_budget and len(sizes):
        total_budget = (
            target.max_epochs * normalizer * float((sizes / sizes**exponent).min())
        )
    uncapped_budget = F.round(weight * total_budget)
    budget = least(
        uncapped_budget, col("source_tokens") * float(target.max_epochs)
    ).cast("long")
    return totals.withColumns({"weight": weight, "budget": budget})


def _schedule_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute the token offset, ``block_start``, for each block and ``epoch`` that starts within the budget."""
    blocks = doc_sizes.groupBy("source", "block", "source_tokens", "budget").agg(
        F.sum("tokens").alias("tokens")
    )
    last_epoch = expr("CAST(greatest(budget - 1, 0) DIV source_tokens AS INT)")
    schedule = blocks.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    permutation = [xxhash64("source", "epoch", "block", lit(seed)), "block"]
    start = col("epoch") * col("source_tokens") + _tokens_before(
        ["source", "epoch"], permutation
    )
    schedule = schedule.withColumn("block_start", start).filter("block_start < budget")
    return schedule.select("source", "block", "epoch", "block_start")


def _tokens_before(partition_by: list[str], order_by: list[ColumnOrName]) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(greatest("tokens", lit(0))).over(preceding_rows), lit(0))

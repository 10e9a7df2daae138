"""Mix data sources according to target weights, with word-level precision.

Each source's documents are ordered by hash. A source fills its word budget with as many full
epochs as fit, followed by a partial epoch that may end mid-document. The cutoff is found using
running totals over range-sorted blocks. These read one narrow row per document and produce one row
per source, so a large source is spread across many tasks and no text is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.joins import join_null_safe
from arpent.operators.ordering import with_range_blocks, with_preceding_row_count
from arpent.scratch import broadcast_if_small, materialize_lookup, materialize

_WORD = r"[^\x20\x09-\x0D]"
_SPACE = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``, created by :func:`plan_mix`."""

    docs: DataFrame
    seed: int
    sizes: DataFrame
    cuts: DataFrame

    def allocation(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row.

        ``target`` is the source's target word count. ``taken`` is the number of words the row
        contributes to the mix across all epochs.
        """
        partial_epoch_words = (
            "if(draw < cut_draw, size, if(draw = cut_draw, least(size, cut_words), 0))"
        )
        sampled_words = f"epochs * size + {partial_epoch_words} AS taken"
        return join_null_safe(self.sizes, self.cuts, ["source"]).selectExpr(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, repeating each row per zero-based ``epoch`` that samples it.

        The text at a source's cutoff is truncated after its last sampled word. Rows without words
        are dropped.
        """
        nonempty_docs = self.docs.filter(F.col("text").rlike(_WORD)).select(
            "source",
            _sampling_hash(self.seed).alias("draw"),
            F.struct("*").alias("row"),
        )
        in_partial_epoch = "draw < cut_draw OR draw = cut_draw AND cut_words > 0"
        replicated = (
            join_null_safe(nonempty_docs, self.cuts, ["source"])
            .withColumn("copies", F.expr(f"epochs + if({in_partial_epoch}, 1, 0)"))
            .filter("copies > 0")
            .withColumn("epoch", F.explode(F.expr("sequence(0, int(copies) - 1)")))
        )
        prefix_pattern = F.format_string(
            f"^(?:{_SPACE}*+{_WORD}++){{%d}}+", "cut_words"
        )
        text = F.when(
            F.expr("epoch = epochs AND draw = cut_draw"),
            F.regexp_substr("row.text", prefix_pattern),
        ).otherwise(F.col("row.text"))
        row = F.col("row").withField("text", text).withField("epoch", F.col("epoch"))
        return replicated.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``fraction`` of all words across sources in proportion to ``(source, weight)``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Sources without a positive weight are excluded. A null ``source`` is
    treated as a regular source, and a null text has zero words. Each source contributes its target,
    rounded to a whole word. Rows with the same ``doc_id`` (including null) and ``text`` are treated
    identically: at the cutoff, they split the remaining words evenly, rounded down. The result does
    not depend on partitioning.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(f"{_WORD}+")), F.lit(0)).cast(
        "long"
    )
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _sampling_hash(seed).alias("draw"),
            word_count.alias("size"),
        )
    )
    targets = materialize_lookup(
        _compute_source_targets(sizes, weights, fraction, max_epochs)
    )
    cutoffs = join_null_safe(
        targets, _compute_sampling_cutoffs(sizes, targets), ["source"], "left"
    )
    return MixPlan(docs, seed, sizes, materialize_lookup(cutoffs))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    blocks = with_range_blocks(docs.select("source").distinct(), ["source"])
    weight_index = (F.col("rows_before") % len(cycle)).cast("int")
    ranked = with_preceding_row_count(
        blocks.withColumn("all", F.lit(0)), ["all"], ["block"], ["source"]
    )
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, split into full ``epochs`` and ``remainder`` words."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(join_null_safe(totals, weights, ["source"], "left"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs

    # Water-filling: each pass redistributes the capped sources' shortfall to the remaining sources.
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        unassigned = fraction * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        words_per_weight_expr = F.try_divide(
            unassigned, F.sum(F.when(~is_capped, weight))
        )
        new_n_capped, new_words_per_weight = sources.agg(
            F.count_if(is_capped), words_per_weight_expr
        ).first()
        if new_words_per_weight is None or new_n_capped <= n_capped:
            break
        words_per_weight = new_words_per_weight
        n_capped = new_n_capped

    return (
        sources.select(
            "source",
            "source_size",
            F.least(weight * words_per_weight, cap).alias("target"),
        )
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn("remainder", F.expr("budget - epochs * source_size"))
    )


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash where each source's partial epoch ends and the number of words kept there."""
    words_by_hash = sizes.groupBy("source", "draw").agg(
        F.sum("size").alias("words"), F.count("*").alias("n")
    )
    blocks = with_range_blocks(words_by_hash, ["source", "draw"])
    running_totals = with_preceding_row_count(
        blocks, ["source"], ["block"], ["draw"], weight="words"
    )
    return (
        join_null_safe(running_totals, broadcast_if_small(targets), ["source"])
        .filter("rows_before <= remainder AND remainder < rows_before + words")
        .selectExpr(
            "source", "draw AS cut_draw", "(remainder - rows_before) div n AS cut_words"
        )
    )

"""Mix data sources according to a curriculum of weights that change during training.

A source's schedule is piecewise linear, with weights at evenly spaced knots from the start of training (0) to the
end (1). Its integral determines the source's share of the word budget, and the integral up to a given time is the
source's cumulative demand. Inverting it gives each document a position: the time at which demand reaches the
document's middle word. Sorting by position yields a mix that follows the schedules throughout training.

Document size is measured in words, and documents without words are never sampled. Null is treated as a regular source.
Sources without a schedule get no budget, null or negative weights count as 0, and the maximum schedule is used if a
source has several. Duplicate rows are separate documents. The mix is deterministic for a given input and seed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
)

from marginlens.llm.corpus import (
    RANGE_ROWS,
    WORD_PATTERN,
    document_key,
    limit_rows_per_key,
    pack_rows,
    unpack_rows,
)
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.lookup import lookup
from marginlens.operators.running import with_running_aggregates
from marginlens.sources.scratch import checkpointed, stage_as_parquet


@dataclass(frozen=True)
class MixSettings:
    """Mixing settings: ``budget`` is a multiple of the corpus word count, and ``max_epochs`` caps passes per source."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def plan_mix(
    docs: DataFrame, schedules: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row's ``doc`` key, ``size`` and ``positions``, with its source's ``source_size`` and ``target``.

    ``docs`` must also have ``source``; ``schedules`` must have ``source`` and a ``weights`` array. A document gets one
    position each time it is sampled. Each source's sampled word count is within half a document of its target.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = stage_as_parquet(
        docs.select(
            document_key("source"), struct("source").alias("origin"), word_count
        )
    )
    targets = _allocate_source_targets(
        aggregate(doc_sizes, ["origin"], source_size="sum(size)"), schedules, settings
    )
    randomized = with_columns(doc_sizes, draw=f"xxhash64(doc, {settings.seed})")
    running_totals = with_running_aggregates(
        randomized, ["draw", "doc"], ["origin"], min_range_rows=RANGE_ROWS, upto="size"
    )
    running_totals = lookup(running_totals, targets, "origin", spread_by="doc")

    epochs_expr = f"sequence(0, {max(math.ceil(settings.max_epochs) - 1, 0)})"
    midpoints_expr = (
        f"transform({epochs_expr}, epoch -> epoch * source_size + upto - size / 2)"
    )
    sampled_midpoints = expr(
        f"filter({midpoints_expr}, words -> size > 0 AND words < target)"
    )
    positions = transform(
        sampled_midpoints,
        lambda x: _invert_schedule_integral(x / col("target") * col("weight")),
    )
    return running_totals.select(
        "doc", "size", "source_size", "target", positions.alias("positions")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    settings: MixSettings = MixSettings(),
    position: str | None = "position",
) -> DataFrame:
    """Return the documents range-sorted into training order, with one row each time a document is sampled.

    ``position`` names the output column to add or replace. Pass None to return only the input columns.
    """
    mix_plan = stage_as_parquet(
        plan_mix(docs, schedules, settings).select("doc", "positions")
    ).filter("size(positions) > 0")
    sampled_docs = limit_rows_per_key(pack_rows(docs, "source")).join(mix_plan, "doc")
    ordered = sampled_docs.select(
        "doc", "row", explode("positions").alias("at")
    ).orderBy("at", "doc")
    return unpack_rows(ordered, **({position: col("at")} if position else {}))


def _allocate_source_targets(
    sizes: DataFrame, schedules: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget in proportion to schedule integrals, redistributing any source's shortfall by weight."""
    source_knots = aggregate(
        schedules.select(struct("source").alias("origin"), "weights"),
        ["origin"],
        knots="max(weights)",
    )
    sources = with_columns(
        sizes.join(source_knots, "origin", "left"),
        knots="transform(knots, w -> greatest(double(w), 0D))",
    )
    sources = with_columns(
        sources,
        knots="if(size(knots) > 1, knots, array_repeat(coalesce(get(knots, 0), 0D), 2))",
    )
    trapezoid_expr = "(knots[i - 1] + knots[i]) / 2 / (size(knots) - 1)"
    integral_expr = f"(sums, i) -> array_append(sums, sums[i - 1] + {trapezoid_expr})"
    sources = with_columns(
        sources,
        demand=f"aggregate(sequence(1, size(knots) - 1), array(0D), {integral_expr})",
    )
    sources = with_columns(
        sources,
        weight="element_at(demand, -1)",
        supply=f"source_size * {float(settings.max_epochs)}D",
    )
    sources = checkpointed(
        with_columns(sources, runs_dry_at="try_divide(supply, weight)")
    )

    # Water-filling: sources reach capacity in a fixed order. Each prefix of exhausted sources gives a candidate level,
    # in words per unit of weight, at which the remaining sources would meet the budget. The solution is the maximum.
    totals = aggregate(
        sources,
        budget=f"sum(source_size) * {float(settings.budget)}D",
        weights="sum(weight)",
    )
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"),
        ["runs_dry_at", "origin"],
        supplied="supply",
        weighed="weight",
    )
    level_expr = "max((budget - (supplied - supply)) / greatest(weights - (weighed - weight), weight))"
    sources_with_level = join_summary(
        sources, aggregate(join_summary(running_totals, totals), level=level_expr)
    )
    targets = with_columns(
        sources_with_level, target="if(weight > 0, least(supply, level * weight), 0D)"
    )
    return checkpointed(
        targets.select("origin", "source_size", "target", "weight", "knots", "demand")
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time at which the row's schedule integral reaches ``area`` by solving that segment's quadratic."""
    knots, demand = col("knots"), col("demand")
    n_segments = size(knots) - 1
    segment = least(size(F.filter(demand, lambda x: x <= area)), n_segments) - 1
    residual = (area - get(demand, segment)) * n_segments
    start_weight = get(knots, segment)
    end_weight = get(knots, segment + 1)
    weight_at_root = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * residual,
            lit(0.0),
        )
    )
    return (
        segment
        + coalesce(try_divide(2 * residual, start_weight + weight_at_root), lit(0.0))
    ) / n_segments

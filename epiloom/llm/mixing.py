"""Mix data sources according to target weights that vary during training.

A source's *schedule* is a piecewise linear function, given by its weights at evenly spaced points of training time
from 0 to 1. The integral of the schedule determines how many words the source contributes in total. The cumulative
integral determines how many it has contributed by a given time, and its inverse gives each document copy its position.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from epiloom.primitives.skew import find_hot_keys, add_running_totals, salted_join
from epiloom.runtime import ROWS_PER_TASK, get_shared_dir, ensure_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Schedules with mean weights 5, 2 and 1. High-weight sources dominate early, and low-weight sources ramp up later.
CURRICULUM = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = CURRICULUM
) -> DataFrame:
    """Return ``(source, schedule)``, assigning schedules round-robin to sources in code point order, null last."""
    sources_df = (
        documents.select("source")
        .distinct()
        .withColumns({"corpus": lit(0), "sources": lit(1)})
    )
    ranked_df = add_running_totals(
        sources_df, ["corpus"], [col("source").asc_nulls_last()], ["sources"]
    )
    schedule_array = array(
        *[array(*[lit(float(weight)) for weight in schedule]) for schedule in schedules]
    )
    schedule_idx = pmod(col("sources_so_far") - 1, lit(len(schedules))).cast("int")
    return ranked_df.select(
        "source", get(schedule_array, schedule_idx).alias("schedule")
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    Returns one row per input row, with ``doc_id``, ``source``, ``text_hash``, its ``size`` in words, its source's
    ``source_size`` and ``target``, the number of words ``taken`` from it, and the training ``positions`` of its copies.
    Duplicate rows are treated as separate documents and are read consecutively.

    The word budget is ``share`` of all words, allocated in proportion to the integrals of the
    ``schedules (source, schedule)``. Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed
    to the others by weight. A source is read in seeded random order, and a whole document is selected if its midpoint
    falls within the target, so a source misses its target by at most half a document. Null is treated as a regular
    source. Documents with no words and sources with no schedule are not selected. Empty input returns no rows, and
    other columns are not read.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    get_shared_dir(documents.sparkSession)
    text = coalesce("text", lit(""))
    size = col("size")
    # A struct is never null, so wrapping the source makes the join key null-safe.
    source_key = struct("source").alias("source_key")
    doc_sizes_df = (
        documents.select(
            "doc_id",
            source_key,
            xxhash64(text).alias("text_hash"),
            regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        )
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "text_hash"))
        # Only breaks ties between otherwise identical rows, so the result does not depend on the partitioning.
        .withColumn("serial", monotonically_increasing_id())
        .checkpoint()
    )

    schedule = coalesce("schedule", array(lit(0.0)))
    sources_df = (
        doc_sizes_df.groupBy("source_key")
        .agg(F.sum(size).alias("source_size"))
        .join(
            schedules.select(source_key, col("schedule").cast("array<double>")),
            "source_key",
            "left",
        )
        .withColumn(
            "schedule",
            when(F.size(schedule) == 1, concat(schedule, schedule)).otherwise(schedule),
        )
        .withColumn("areas", _integrate_schedule(col("schedule")))
        .withColumn("weight", element_at("areas", -1))
        .checkpoint()
    )
    words_per_weight = _solve_words_per_weight(sources_df, share, max_epochs)
    capacity = col("source_size").cast("double") * max_epochs
    target = when(
        col("weight") > 0, least(col("weight") * words_per_weight, capacity)
    ).otherwise(0.0)

    running_totals_df = add_running_totals(
        doc_sizes_df,
        ["source_key"],
        ["draw", "doc_id", "text_hash", "serial"],
        ["size"],
    )
    joined_df = salted_join(
        running_totals_df,
        sources_df.withColumn("target", target),
        ["source_key"],
        ["serial"],
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("size_so_far") - size / 2,
    )
    selected_midpoints = F.filter(
        midpoints, lambda offset: (size > 0) & (offset <= col("target"))
    )
    positions = transform(
        selected_midpoints,
        lambda offset: _invert_schedule_integral(
            offset / col("target") * col("weight")
        ),
    )
    return joined_df.select(
        "doc_id",
        "source_key.source",
        "text_hash",
        "size",
        "source_size",
        "target",
        (size * F.size(selected_midpoints)).alias("taken"),
        positions.alias("positions"),
    )


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""
    num_steps = F.size(schedule) - 1
    is_valid = (num_steps > 0) & forall(
        schedule, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    areas = aggregate(
        sequence(lit(1), num_steps),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, element_at(acc, -1) + (schedule[i - 1] + schedule[i]) / (2 * num_steps)
        ),
    )
    return when(is_valid, areas).otherwise(
        raise_error("A schedule needs finite weights that are not negative")
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time when the row's schedule integral, which is piecewise quadratic, reaches a positive ``area``."""
    schedule = col("schedule")
    areas = col("areas")
    num_steps = F.size(schedule) - 1
    step = (
        least(
            F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)),
            num_steps,
        )
        - 1
    )
    remainder = (area - areas[step]) * num_steps
    start_weight = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    end_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remainder, lit(0.0))
    )
    return (
        step + least(try_divide(2 * remainder, start_weight + end_weight), lit(1.0))
    ) / num_steps


def _solve_words_per_weight(
    sources_df: DataFrame, share: float, max_epochs: int
) -> float:
    """Solve for words per unit of weight by water-filling, until the remaining sources cover the exhausted ones."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = weight * words_per_weight >= capacity
        total_words, exhausted_words, remaining_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_exhausted, capacity).otherwise(0)),
            # Decimal sums are order-independent, so reruns give bit-identical results.
            F.sum(when(~is_exhausted, weight.cast("decimal(38, 18)"))),
        ).first()
        if not remaining_weight:
            return words_per_weight
        next_estimate = (share * total_words - exhausted_words) / float(
            remaining_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def mix_documents(
    documents: DataFrame, schedules: DataFrame, **options: float
) -> DataFrame:
    """Return the training data: one row per copy selected by ``plan_mix``, globally sorted by position.

    Input columns are preserved, and the partitions are in training order. Ties on position are broken by id,
    source and text hash.
    """
    text_hash = xxhash64(coalesce("text", lit(""))).alias("text_hash")
    selected_df = (
        plan_mix(documents, schedules, **options)
        .filter(col("taken") > 0)
        .select(struct("doc_id", "source", "text_hash").alias("key"), "positions")
        .checkpoint()
    )
    join_key = struct("doc_id", "source", text_hash)
    deduplicated_df = documents.select(
        join_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    # Salting shuffles the texts a second time, so use it only if a row has more duplicates than one task should hold.
    if find_hot_keys(selected_df, ["key"], ROWS_PER_TASK).isEmpty():
        joined_df = selected_df.join(deduplicated_df, "key")
    else:
        joined_df = salted_join(
            selected_df,
            deduplicated_df,
            ["key"],
            ["positions"],
            rows_per_task=ROWS_PER_TASK,
        )
    exploded_df = joined_df.select("key", "row", explode("positions").alias("position"))
    return exploded_df.orderBy("position", "key").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its sampled word count under the default curriculum, ordered by first position."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan_df = plan_mix(
        ensure_parallelism(documents),
        assign_schedules_round_robin(documents),
        share=1.0,
        max_epochs=3,
    )
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )

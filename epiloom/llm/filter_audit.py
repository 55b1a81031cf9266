"""Measure overlap between corpus filters: removals under every ordering, and Shapley attribution of the total.

Documents are scanned once and aggregated into counts by the set of filters they fail. These counts give each group a
table of how many rows every *coalition* (subset) of filters would remove. All per-step counts are differences between
entries in that table. Shapley values come from a weighted least-squares fit to it (Charnes et al. 1988; Lundberg and
Lee 2017).

A set of filters is encoded as a bitmask in which bit i represents the i-th filter.
"""

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from epiloom.functions.numeric import sum_columns, sum_count_array
from epiloom.primitives.skew import salted_join
from epiloom.runtime import materialise, ensure_parallelism

# The report has n * n! rows per group, which is 35,280 for seven filters.
MAX_FILTERS = 7
STEPS_TYPE = (
    "array<struct<filter_order: string, step: int, filter: int, own: int, before: int>>"
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Thresholds for the built-in filters.
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPERCASE_PERCENT = 5
UNWANTED_SYMBOLS_PATTERN = "[#$%&*|]"


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    repeats: Column | None = None,
) -> DataFrame:
    """Report the effect of each filter step, with one row per ``part``, ``filter_order`` and 1-based ``step``.

    ``part`` is the grouping key. ``fail_conditions`` maps each filter's one-character name to the condition under
    which a row fails it. The counts are ``kept`` (remaining after the step), ``removed`` (dropped by the step),
    ``redundant`` (fails this filter but was removed earlier) and ``unique_fails`` (fails only this filter). Each
    entry in ``losses`` adds a count of the removed rows that match its condition. ``shapley`` is the filter's Shapley
    value times the number of orderings, which equals its total removals across all orderings.

    Null conditions are treated as false, and a null ``part`` forms its own group. Rows are weighted by ``repeats``
    (default 1). Empty input returns no rows. Groups are never collected to the driver, so their number is unlimited.
    """
    filter_names, losses = list(fail_conditions), losses or {}
    if not 1 <= len(filter_names) <= MAX_FILTERS or any(
        len(filter_name) != 1 for filter_name in filter_names
    ):
        raise ValueError(
            f"There must be 1 to {MAX_FILTERS} filters, each named by one character"
        )
    full_mask = (1 << len(filter_names)) - 1
    step_mask = col("own")
    prior_mask = col("before")

    def removed_by(coalition: Column | int, metric_index: int = 0) -> Column:
        return col("removals")[coalition][metric_index]

    def removed_at_step(metric_index: int) -> Column:
        return removed_by(prior_mask + step_mask, metric_index) - removed_by(
            prior_mask, metric_index
        )

    def sum_weighted_removals(weights: Column) -> Column:
        return sum_count_array(
            zip_with(weights, "removals", lambda weight, removed: weight * removed[0])
        )

    num_orders = math.factorial(len(filter_names))
    int_weights = [
        [int(weight * num_orders) for weight in row]
        for row in compute_shapley_weights(len(filter_names))
    ]
    return (
        count_coalition_removals(
            df, list(fail_conditions.values()), part, list(losses.values()), repeats
        )
        .withColumn(
            "shapley",
            transform(
                _nested_literal(int_weights, "array<array<long>>"),
                sum_weighted_removals,
            ),
        )
        .select(
            "*",
            inline(_nested_literal(_enumerate_filter_steps(filter_names), STEPS_TYPE)),
        )
        .select(
            "part",
            "filter_order",
            "step",
            (col("total") - removed_by(prior_mask + step_mask)).alias("kept"),
            removed_at_step(0).alias("removed"),
            (removed_by(step_mask) - removed_at_step(0)).alias("redundant"),
            (removed_by(full_mask) - removed_by(full_mask - step_mask)).alias(
                "unique_fails"
            ),
            *[
                removed_at_step(metric_index).alias(name)
                for metric_index, name in enumerate(losses, 1)
            ],
            col("shapley")[col("filter")].alias("shapley"),
        )
    )


def count_coalition_removals(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column,
    loss_conditions: Sequence[Column] = (),
    repeats: Column | None = None,
) -> DataFrame:
    """Return the ``total`` row count and the ``removals`` of every filter coalition for each ``part``.

    ``removals[coalition]`` holds the number of rows that fail any filter in the coalition, followed by how many of
    those match each of ``loss_conditions``.
    """
    repeats = lit(1) if repeats is None else repeats
    failure_mask = sum_columns(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(fail_conditions)
    )
    counts = [
        F.sum(when(condition, repeats).otherwise(0))
        for condition in (lit(True), *loss_conditions)
    ]

    def removed_by(coalition: Column) -> Column:
        matched = F.filter(
            "patterns", lambda pattern: pattern["failed"].bitwiseAND(coalition) != 0
        )
        zeros = array_repeat(lit(0).cast("long"), len(counts))
        return aggregate(
            matched["counts"],
            zeros,
            lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
        )

    coalitions = sequence(lit(0), lit((1 << len(fail_conditions)) - 1))
    return (
        df.groupBy(part.alias("part"), failure_mask.alias("failed"))
        .agg(array(*counts).alias("counts"))
        .groupBy("part")
        .agg(
            F.sum(col("counts")[0]).alias("total"),
            collect_list(struct("failed", "counts")).alias("patterns"),
        )
        .select("part", "total", transform(coalitions, removed_by).alias("removals"))
    )


def compute_shapley_weights(n_players: int) -> list[list[Fraction]]:
    """Compute the exact weight of each coalition's payoff (column) in each player's Shapley value (row).

    Shapley values are the best additive fit to all proper coalitions under the Shapley kernel, constrained to sum to
    the grand coalition's payoff. The constraint's Lagrange multiplier adds one row to the normal equations. Their
    right-hand side is linear in the payoffs, so one solve covers every game. The empty coalition has payoff 0.
    """
    grand_coalition = (1 << n_players) - 1
    lhs = [[Fraction(0)] * n_players + [Fraction(1)] for _ in range(n_players)] + [
        [Fraction(1)] * n_players + [Fraction(0)]
    ]
    rhs = [[Fraction(0)] * (grand_coalition + 1) for _ in range(n_players + 1)]
    rhs[n_players][grand_coalition] = Fraction(1)
    for coalition in range(1, grand_coalition):
        members = [player for player in range(n_players) if coalition >> player & 1]
        size = len(members)
        kernel = Fraction(
            n_players - 1, math.comb(n_players, size) * size * (n_players - size)
        )
        for player in members:
            rhs[player][coalition] = kernel
            for other in members:
                lhs[player][other] += kernel
    return _solve_linear_system(lhs, rhs)[:n_players]


def _solve_linear_system(
    lhs: list[list[Fraction]], rhs: list[list[Fraction]]
) -> list[list[Fraction]]:
    """Solve a nonsingular system with multiple right-hand sides by Gauss-Jordan elimination."""
    size, rows = len(lhs), [lhs_row + rhs_row for lhs_row, rhs_row in zip(lhs, rhs)]
    for column in range(size):
        pivot_row = rows.pop(
            next(row for row in range(column, size) if rows[row][column])
        )
        normalized_row = [value / pivot_row[column] for value in pivot_row]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, normalized_row)
            ]
            for row in rows
        ]
        rows.insert(column, normalized_row)
    return [row[size:] for row in rows]


def _enumerate_filter_steps(filter_names: Sequence[str]) -> list[dict]:
    """List every step of every ordering, with its filter's index and bitmask and the bitmask of earlier filters."""
    return [
        {
            "filter_order": "".join(filter_names[index] for index in order),
            "step": position + 1,
            "filter": order[position],
            "own": 1 << order[position],
            "before": sum(1 << index for index in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position in range(len(filter_names))
    ]


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def flag_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct document with its ``source``, ``repeats``, ``good`` and ``toxic`` labels, and five flags.

    The flags are ``short`` (under 50 words), ``repetitive`` (under 65% of words are distinct), ``shouting`` (over 5%
    of characters are A-Z), ``marked_up`` (contains any of ``#$%&*|``) and ``copied`` (a smaller ID anywhere in the
    table has the same text, compared by SHA-256). Text is never shuffled, and each task holds only one document's
    words at a time.

    Null texts and sources are treated as empty strings. Rows with the same ID are not duplicates of each other, and
    a null ID is neither smaller nor greater than any other. An ID with multiple label rows is ``good`` or ``toxic``
    if any of them marks it as such.
    """
    text, words = col("text"), col("words")
    word_count = F.size(words).cast("long")
    distinct_word_count = F.size(array_distinct(words)).cast("long")
    char_count = length(text).cast("long")
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("long")
    flagged_docs = (
        documents.select(
            "doc_id", coalesce("source", lit("")), coalesce("text", lit(""))
        )
        .toDF("doc_id", "source", "text")
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .select(
            "doc_id",
            "source",
            unhex(sha2(text, 256)).alias("digest"),
            (word_count < MIN_WORDS).alias("short"),
            (100 * distinct_word_count < MIN_DISTINCT_PERCENT * word_count).alias(
                "repetitive"
            ),
            (100 * uppercase_count > MAX_UPPERCASE_PERCENT * char_count).alias(
                "shouting"
            ),
            text.rlike(UNWANTED_SYMBOLS_PATTERN).alias("marked_up"),
        )
    )
    distinct_docs = materialise(
        flagged_docs.groupBy(*flagged_docs.columns).agg(count("*").alias("repeats"))
    )

    # Look up each text's smallest ID by joining on both digest and ID, so heavily duplicated texts do not cause skew.
    originals = distinct_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return (
        salted_join(distinct_docs, doc_labels, ["doc_id"], ["digest", "source"], "left")
        .join(originals, ["digest", "doc_id"], "left")
        .withColumn("copied", isnotnull("doc_id") & isnull("is_original"))
        .drop("digest", "is_original")
    )


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` per source, using the five flags from ``flag_documents`` as filters A to E.

    ``good_lost`` and ``toxic_lost`` count the removed documents labelled good and toxic, respectively.
    """
    flag_columns = {
        "A": "short",
        "B": "repetitive",
        "C": "shouting",
        "D": "marked_up",
        "E": "copied",
    }
    return audit_filters(
        flag_documents(documents, labels),
        {
            filter_name: col(column_name)
            for filter_name, column_name in flag_columns.items()
        },
        part=col("source"),
        losses={"good_lost": col("good"), "toxic_lost": col("toxic")},
        repeats=col("repeats"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters remove from each source at every step of all 120 orderings."""
    documents = ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return audit_documents(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
fates AS (
    SELECT *, filter_order[step] AS letter,
           length(regexp_extract(filter_order, '^[^-' || failed || ']*')) + 1 AS removed_at
    FROM verdicts, steps)
SELECT part, filter_order, step, count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND good) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic) AS toxic_lost,
       (sum(count(*) FILTER (removed_at = step)) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
"""

"""Test the code paths for large or skewed tables by forcing them on small inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from epiloom.primitives.quantiles import exact_percentiles, percentile_of_counts
from epiloom.primitives.revisions import get_latest_per_key
from epiloom.primitives.skew import add_salt, add_running_totals, salted_join
from tests.support import NAN, assert_same_rows, get_physical_plan, make_df


@pytest.fixture
def crowded(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id") % 40)
    return spark.range(900).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, crowded, how):
    lookup_df = spark.range(60).select(
        (col("id") % 30).alias("key"), col("id").alias("answer")
    )
    joined_df = salted_join(crowded, lookup_df, ["key"], ["id"], how, rows_per_task=50)
    assert_same_rows(joined_df, crowded.join(lookup_df, "key", how))


def test_salting_splits_hot_and_null_keys_and_replicates_only_their_lookup_rows(
    spark, crowded
):
    salted_df, replicated_df = add_salt(
        crowded, spark.range(40).toDF("key"), ["key"], ["id"], rows_per_task=50
    )
    assert salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 75
    assert replicated_df.filter(col("key") > 0).count() == 39


def test_precomputed_key_counts_determine_number_of_salt_buckets(spark, crowded):
    key_counts = make_df(spark, "key long, count long", [(0, 500), (2, 50)])
    salted_df, replicated_df = add_salt(
        crowded, spark.range(40).toDF("key"), ["key"], ["id"], 50, key_counts
    )
    assert (
        salted_df.filter(col("key") == 0).select("_salt").distinct().count() == 10
        and replicated_df.count() == 49
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_range_partitioned_running_totals_match_window_function(crowded, keys):
    df = crowded.dropna().withColumn("n", col("id") % 7)
    partitioned_df, windowed_df = (
        add_running_totals(df, keys, [desc("id")], ["n"], max_rows)
        for max_rows in (None, 900)
    )
    assert_same_rows(partitioned_df.select(*windowed_df.columns), windowed_df)


def test_percentiles_from_value_counts(spark):
    counts = make_df(
        spark, "value double, n bigint", [(0, 1), (10, 3), (30, 1), (100, 1)]
    )
    cumulative_counts = add_running_totals(counts, [], ["value"], ["n"])
    percentiles = cumulative_counts.agg(
        *map(percentile_of_counts, (0.0, 0.5, 0.9, 1.0))
    ).first()
    assert list(percentiles) == pytest.approx(
        np.quantile([0, 10, 10, 10, 30, 100], [0, 0.5, 0.9, 1])
    )


@pytest.mark.parametrize("slots", [8, 20_000])
def test_exact_percentiles_of_edge_case_distributions(spark, slots):
    rng = np.random.default_rng(1)
    columns = {
        "wide": rng.standard_cauchy(3000) * 1e6,
        "narrow": 5 + rng.random(3000) * 1e-9,
        "tied": np.where(rng.random(3000) < 0.6, 0.0, rng.normal(0, 1e-4, 3000)),
        "sparse": np.where(rng.random(3000) < 0.9, NAN, rng.normal(size=3000)),
    }
    schema = ", ".join(f"{name} double" for name in [*columns, "empty"])
    probabilities = [0.0, 0.02, 0.5, 0.98, 1.0]
    df = make_df(spark, schema, list(zip(*columns.values())))
    percentiles = exact_percentiles(df, df.columns, probabilities, slots)
    assert percentiles.pop("empty") == [None] * 5
    for name, values in columns.items():
        np.testing.assert_allclose(
            percentiles[name], np.nanquantile(values, probabilities), rtol=1e-13
        )


def test_deduplication_uses_partial_aggregation_and_preserves_nulls_in_latest_row(
    spark,
):
    df = make_df(
        spark,
        "id int, revision int, value string",
        [(1, 1, "old"), (1, 2, None)] * 50 + [(2, 1, "only")],
    )
    latest_df = get_latest_per_key(df.repartition(4), ["id"], "revision")
    assert sorted(latest_df.collect()) == [(1, 2, None), (2, 1, "only")]
    assert "partial_max" in get_physical_plan(latest_df)

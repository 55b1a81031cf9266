"""Case forecasts from a convolutional network over each district's weekly history.

The panel is aggregated to one row per district, whose size is bounded by the number of weeks. Training is synchronous:
in each step, tasks compute the gradient for their districts in the batch, and Spark sums the results. Districts are
assigned to batches by a seeded hash of their code, so the model is independent of the partitioning and the cluster.
Only the gradient of the few thousand weights is collected from the executors.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    date_add,
    dayofyear,
    expm1,
    get,
    greatest,
    inline,
    last,
    lit,
    log1p,
    pmod,
    posexplode,
    sin,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epiloom.domain import (
    CASE_COLUMNS,
    DISEASES,
    DISTRICT_COL,
    HORIZONS_WEEKS,
    SEED,
    WEEK_COL,
    require_one_of,
)
from epiloom.functions.numeric import sum_columns
from epiloom.functions.series import series_lead, cumsum_rolling_mean, expanding_window
from epiloom.models.convolution import AdamOptimiser, CausalNetwork
from epiloom.models.design import climate_z_scores, feature_array, mask_out_of_range
from epiloom.operators.folds import HOLDOUT_MONTHS, holdout_cutoff
from epiloom.operators.impute.carry import add_missing_weeks
from epiloom.primitives.arrays import matrix_to_lists, split_into_lists
from epiloom.primitives.reductions import aggregate_vectors
from epiloom.runtime import materialise, get_target_parallelism

# Maps each forecast column to its quantile of the case count.
QUANTILES = {"cases_lower": 0.1, "expected_cases": 0.5, "cases_upper": 0.9}
EPOCHS = 25
BATCHES = 2

_INPUT_CHANNELS = (
    "level",
    "above_level",
    "is_reported",
    "temp_z",
    "rain_z",
    "humidity_z",
    "season_sin",
    "season_cos",
)
# Small enough for a layer's arrays to stay in the CPU cache.
_SERIES_PER_CHUNK = 16
_LEARNING_RATE = 0.02


def forecast_case_series(
    panel: DataFrame,
    disease: str = "dengue",
    horizons: Sequence[int] = HORIZONS_WEEKS,
    holdout_months: int = HOLDOUT_MONTHS,
    passes: int = EPOCHS,
    batches: int = BATCHES,
) -> DataFrame:
    """Forecast median cases and an 80% prediction interval for each origin week and horizon (in calendar weeks).

    The network trains only on outcomes before the latest ``holdout_months``. Forecast origins are the holdout
    weeks and each district's last week. ``actual_cases`` is the outcome, if known, and
    ``last_known_cases`` is the naive baseline. Training runs ``passes`` epochs over all districts, each with
    ``batches`` steps.
    """
    require_one_of("disease", disease, DISEASES)
    n_partitions = get_target_parallelism(panel.sparkSession)
    series_df = materialise(
        _build_series(panel, disease, horizons, holdout_months, n_partitions)
    )
    network = CausalNetwork(len(_INPUT_CHANNELS), len(horizons) * len(QUANTILES))

    weights = network.initial_weights(SEED)
    optimiser = AdamOptimiser(_LEARNING_RATE)
    n_steps = passes * batches
    batch_id = pmod(xxhash64(lit(SEED), DISTRICT_COL), lit(batches))
    batch_dfs = [
        materialise(
            series_df.filter(batch_id == index)
            .select("weeks.inputs", "weeks.targets")
            .hint("rebalance")
        )
        for index in range(batches)
    ]
    for step in range(n_steps):
        totals = aggregate_vectors(
            batch_dfs[step % batches], partial(_gradient_sums, network, weights), F.sum
        )
        if len(totals) and totals[0]:
            weights += optimiser.step(totals[1:] / totals[0]) * min(
                1.0, 2 * (1 - step / n_steps)
            )

    weekly_df = series_df.select(
        DISTRICT_COL,
        inline(arrays_zip("weeks", _predict_series(network, weights).alias("outputs"))),
    )
    origins_df = weekly_df.select(DISTRICT_COL, "weeks.*", "outputs").filter(
        col("is_origin")
    )
    return origins_df.select(
        "*", posexplode(lit(list(horizons))).alias("place", "horizon_weeks")
    ).select(
        DISTRICT_COL,
        col(WEEK_COL).alias("origin_week"),
        "horizon_weeks",
        date_add(WEEK_COL, col("horizon_weeks") * 7).alias("target_week"),
        *_case_quantiles(),
        get("outcomes", "place").alias("actual_cases"),
        "last_known_cases",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the MAE, naive baseline MAE, quantile-based CRPS and interval coverage for each horizon."""
    actual = col("actual_cases")
    errors = {quantile: actual - col(name) for name, quantile in QUANTILES.items()}
    pinball_losses = [
        greatest(quantile * error, (quantile - 1) * error)
        for quantile, error in errors.items()
    ]
    return (
        forecasts.dropna(subset=["actual_cases", "last_known_cases"])
        .groupBy("horizon_weeks")
        .agg(
            F.count("*").alias("n_samples"),
            avg(F.abs(actual - col("expected_cases"))).alias("mae"),
            avg(F.abs(actual - col("last_known_cases"))).alias("naive_mae"),
            avg(2 * sum_columns(pinball_losses) / len(pinball_losses)).alias("crps"),
            avg(
                actual.between(col("cases_lower"), col("cases_upper")).cast("int")
            ).alias("coverage"),
        )
    )


def _build_series(
    panel: DataFrame,
    disease: str,
    horizons: Sequence[int],
    holdout_months: int,
    n_partitions: int,
) -> DataFrame:
    """Build one series per district. Log counts are centred on the past year's ``level`` to normalise for size."""
    cases = mask_out_of_range(CASE_COLUMNS[disease])
    cutoff = col("cutoff")
    level = col("level")
    season_angle = dayofyear(WEEK_COL) * (2 * math.pi / 365.25)
    derived_cols = {
        **climate_z_scores(baseline=col(WEEK_COL) <= cutoff),
        "level": coalesce(cumsum_rolling_mean(log1p(cases), 52), lit(0.0)),
        "is_reported": cases.isNotNull(),
        "season_sin": sin(season_angle),
        "season_cos": cos(season_angle),
        "outcomes": array(*[series_lead(cases, horizon) for horizon in horizons]),
        "last_known_cases": last(cases, ignorenulls=True).over(expanding_window()),
        "is_origin": ((col(WEEK_COL) > cutoff) & ~col("week_added"))
        | series_lead(WEEK_COL, 1).isNull(),
    }
    targets = [
        when(
            date_add(WEEK_COL, 7 * horizon) <= cutoff,
            log1p(col("outcomes")[index]) - level,
        )
        for index, horizon in enumerate(horizons)
    ]
    week_struct = struct(
        WEEK_COL,
        feature_array(_INPUT_CHANNELS).cast("array<float>").alias("inputs"),
        array(*targets).cast("array<float>").alias("targets"),
        *("level", "outcomes", "last_known_cases", "is_origin"),
    )
    return (
        add_missing_weeks(panel.repartition(n_partitions, DISTRICT_COL))
        .withColumn("cutoff", holdout_cutoff(panel, holdout_months).scalar())
        .withColumns(derived_cols)
        .withColumn("above_level", log1p(cases) - level)
        .groupBy(DISTRICT_COL)
        .agg(sort_array(collect_list(week_struct)).alias("weeks"))
        .sortWithinPartitions(DISTRICT_COL)
    )


def _pad_sequences(
    sequences: pa.ListArray, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pad the sequences into one ``(series, week, channel)`` array and return it with a mask of non-padding weeks."""
    lengths = sequences.value_lengths().to_numpy()
    values = (
        sequences.flatten()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(lengths.sum(), -1)
    )
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.full((*valid_mask.shape, values.shape[1]), fill_value, np.float32)
    padded[valid_mask] = values
    return padded, valid_mask


def _gradient_sums(
    network: CausalNetwork, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield one vector per partition: the non-null target count, followed by the gradient of the summed loss."""
    quantiles = np.resize(list(QUANTILES.values()), network.outputs)
    totals = np.zeros(1 + len(weights))
    for batch in batches:
        for start in range(0, batch.num_rows, _SERIES_PER_CHUNK):
            chunk = batch.slice(start, _SERIES_PER_CHUNK)
            inputs = _pad_sequences(chunk["inputs"], 0.0)[0].astype(float)
            targets = np.repeat(
                _pad_sequences(chunk["targets"], np.nan)[0], len(QUANTILES), axis=2
            )
            mean_gradient = network.pinball_gradient(
                weights, inputs, targets, quantiles
            )
            totals += np.count_nonzero(~np.isnan(targets)) * np.append(
                1.0, mean_gradient
            )
    yield totals


def _predict_series(network: CausalNetwork, weights: np.ndarray) -> Column:
    @arrow_udf("array<array<float>>")
    def predict(sequences: pa.Array) -> pa.Array:
        inputs, valid_mask = _pad_sequences(sequences, 0.0)
        chunks = np.array_split(inputs, math.ceil(len(inputs) / _SERIES_PER_CHUNK))
        outputs = np.concatenate(
            [network.predict(weights.astype(np.float32), chunk) for chunk in chunks]
        )[valid_mask]
        return split_into_lists(matrix_to_lists(outputs), valid_mask.sum(axis=1))

    return predict("weeks.inputs")


def _case_quantiles() -> list[Column]:
    """Convert one horizon's outputs to case counts, sorting them to prevent quantile crossing."""
    sorted_outputs = sort_array(
        F.slice("outputs", col("place") * len(QUANTILES) + 1, len(QUANTILES))
    )
    counts = [
        greatest(expm1(sorted_outputs[index] + col("level")), lit(0.0))
        for index in range(len(QUANTILES))
    ]
    return [count.alias(name) for count, name in zip(counts, QUANTILES)]

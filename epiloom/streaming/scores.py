"""Streaming jobs over published risk scores: alert threshold crossings and the latest score per district."""

import logging
import math
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    date_from_unix_date,
    lit,
    struct,
    substring,
    timestamp_add,
    timestamp_diff,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epiloom.domain import ALERT_THRESHOLDS, DISTRICT_COL, WEEK_COL, Thresholds
from epiloom.functions.alerts import alert_level, alert_level_name, alert_level_rank
from epiloom.functions.numeric import nan_to_null
from epiloom.sources.keyed_table import KeyedTable
from epiloom.sources.storage import create_empty_df, exists
from epiloom.streaming.running import start_stateful_foreach_batch

logger = logging.getLogger(__name__)

# Number of recent weeks retained per series to distinguish redelivered scores from out-of-order ones.
STATE_RETENTION_WEEKS = 104

_SERIES_KEY = [DISTRICT_COL, "disease"]

_SCORE_SCHEMA = f"{DISTRICT_COL} string, disease string, {WEEK_COL} date, revision int, risk_score double"
_CROSSING_SCHEMA = f"{_SCORE_SCHEMA}, alert_level string, previous_level string"
_CURRENT_RISK_SCHEMA = f"""
    {DISTRICT_COL} string, disease string, {WEEK_COL} date, revision int, run_id bigint, risk_score double,
    alert_level string"""

# State stores timestamps as epoch microseconds, weeks as epoch days, and alert levels as ranks.
_EPOCH = "1970-01-01 00:00:00"
_ARRIVAL_ORDER = ["published", "week", "revision"]
_STATE_SCHEMA = "level int, published array<long>, week array<int>, revision array<int>"
# Each output row is either a score that triggers an alert or a score that arrived out of order.
_STATE_OUTPUT_COLUMNS = [
    *_SERIES_KEY,
    *_ARRIVAL_ORDER,
    "risk_score",
    "level",
    "previous_level",
    "is_alert",
]
_STATE_OUTPUT_SCHEMA = f"""
    {DISTRICT_COL} string, disease string, published long, week int, revision int, risk_score double, level int,
    previous_level int, is_alert boolean"""
# A task flushes its buffer once it holds this many deduplicated scores.
_MAX_BUFFERED_SCORES = 5_000


def start_alert_crossings(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    thresholds: Thresholds = ALERT_THRESHOLDS,
    accept_disorder: bool = False,
    remembered_weeks: int = STATE_RETENTION_WEEKS,
) -> StreamingQuery:
    """Append a JSON record under ``alerts`` for each score that raises the alert level of its district and disease.

    A score is applied only if its week is later than all previously applied weeks, so duplicates, revisions and
    superseded weeks trigger no alerts. Batches must arrive in publication order; rows within a batch are sorted here.

    A new score published before its series' last applied score could cause missed alerts, so it fails the query.
    With ``accept_disorder``, such scores are processed as they arrive and recorded under ``out-of-order``.

    The state store holds one row per series: its alert level and the first publication time of each of its last
    ``remembered_weeks`` weeks. The cost of a batch therefore does not grow with the stream's history. Each batch
    overwrites its own output partition, so replays are idempotent.
    """
    if remembered_weeks < 1:
        raise ValueError("A series must remember at least its latest week")
    epoch = lit(_EPOCH).cast("timestamp_ntz")
    scores = feed.where(nan_to_null("risk_score").isNotNull()).select(
        *_SERIES_KEY,
        timestamp_diff("MICROSECOND", epoch, col("published_at")).alias("published"),
        unix_date(WEEK_COL).alias("week"),
        "revision",
        "risk_score",
        alert_level_rank("risk_score", thresholds).alias("level"),
    )
    state_fn = partial(_update_series_state, remembered_weeks=remembered_weeks)
    events = (
        scores.mapInArrow(_deduplicate_batches, scores.schema)
        .groupBy(*_SERIES_KEY)
        .applyInPandasWithState(
            state_fn,
            _STATE_OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        score_cols = (
            *_SERIES_KEY,
            date_from_unix_date("week").alias(WEEK_COL),
            "revision",
            "risk_score",
        )
        late_scores = batch_df.where(~col("is_alert"))
        if late_count := late_scores.count():
            message = f"Batch {batch_id} goes back in published_at with {late_count} scores, so alerts may be lost"
            if not accept_disorder:
                raise ValueError(
                    f"{message}. Land whole deliveries in order, or accept the disorder."
                )
            logger.warning(message)
            published_at = timestamp_add("MICROSECOND", "published", epoch).alias(
                "published_at"
            )
            late_scores.select(*score_cols, published_at).write.mode("overwrite").json(
                f"{folder}/out-of-order/batch={batch_id}"
            )
        level_cols = {
            "alert_level": alert_level_name(col("level")),
            "previous_level": alert_level_name(col("previous_level")),
        }
        alerts = (
            batch_df.where(col("is_alert"))
            .withColumns(level_cols)
            .select(*score_cols, *level_cols)
        )
        alerts.write.mode("overwrite").json(f"{folder}/alerts/batch={batch_id}")

    return start_stateful_foreach_batch(events, write_alerts, folder, every)


def read_alert_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts written so far by ``start_alert_crossings``."""
    if not exists(spark, f"{folder}/alerts"):
        return create_empty_df(spark, _CROSSING_SCHEMA)
    return spark.read.schema(_CROSSING_SCHEMA).json(f"{folder}/alerts").drop("batch")


def current_risk_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by ``start_current_risk``, with one row per district and disease."""
    return KeyedTable(
        spark,
        f"{folder}/current",
        _CURRENT_RISK_SCHEMA,
        _SERIES_KEY,
        _department_bucket(),
    )


def start_current_risk(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    thresholds: Thresholds = ALERT_THRESHOLDS,
) -> StreamingQuery:
    """Upsert the highest revision of each series' latest week into ``current_risk_table``, for any arrival order."""
    latest_score = F.max(
        struct(
            WEEK_COL,
            "revision",
            "run_id",
            nan_to_null("risk_score").alias("risk_score"),
        )
    )
    current_risk = (
        feed.groupBy(*_SERIES_KEY)
        .agg(latest_score.alias("newest"))
        .select(*_SERIES_KEY, "newest.*")
        .withColumn("alert_level", alert_level("risk_score", thresholds))
    )
    return start_stateful_foreach_batch(
        current_risk,
        current_risk_table(feed.sparkSession, folder).upsert,
        folder,
        every,
    )


def _department_bucket() -> Column:
    """Hash the district code's two-digit department prefix, so that a regional correction touches few buckets."""
    return crc32(substring(DISTRICT_COL, 1, 2))


def _keep_first_scores(pdfs: list[pd.DataFrame]) -> pd.DataFrame:
    """Keep the first score per series and week, in publication order. Later scores cannot trigger alerts."""
    scores = pdfs[0] if len(pdfs) == 1 else pd.concat(pdfs)
    return (
        scores
        if len(scores) == 1
        else scores.sort_values(_ARRIVAL_ORDER).drop_duplicates([*_SERIES_KEY, "week"])
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicates and revisions map-side, before the shuffle. A streaming aggregation needs unbounded state."""
    buffer = []
    for batch in batches:
        buffer = [_keep_first_scores([*buffer, batch.to_pandas()])]
        if len(buffer[0]) >= _MAX_BUFFERED_SCORES:
            yield pa.RecordBatch.from_pandas(
                buffer.pop(), batch.schema, preserve_index=False
            )
    if buffer:
        yield pa.RecordBatch.from_pandas(
            buffer.pop(), batch.schema, preserve_index=False
        )


def _update_series_state(
    series: tuple,
    deliveries: Iterator[pd.DataFrame],
    state: GroupState,
    remembered_weeks: int,
) -> Iterator[pd.DataFrame]:
    """Update one series' state and emit its alerts and out-of-order scores. Buffers at most one score per week."""
    # A series has few scores, so plain tuples are far cheaper than pandas operations.
    first_scores = {}
    for pdf in deliveries:
        for (
            _,
            _,
            published,
            week,
            revision,
            risk_score,
            rank,
        ) in pdf.to_numpy().tolist():
            if (
                week not in first_scores
                or (published, week, revision) < first_scores[week][0]
            ):
                first_scores[week] = (published, week, revision), risk_score, rank
    level, *state_arrays = state.get if state.exists else (0, [], [], [])
    first_arrivals = {
        week: (published, week, revision)
        for published, week, revision in zip(*state_arrays)
    }
    retention_cutoff = (
        min(first_arrivals) if len(first_arrivals) >= remembered_weeks else -math.inf
    )
    latest_week = max(first_arrivals, default=-math.inf)
    last_applied = first_arrivals.get(latest_week, ())
    events = []

    for arrival, risk_score, rank in sorted(first_scores.values()):
        _, week, _ = arrival
        stored_arrival = first_arrivals.get(week)
        if week < retention_cutoff or (stored_arrival and stored_arrival <= arrival):
            continue
        first_arrivals[week] = arrival
        if arrival < last_applied:
            events.append((*series, *arrival, risk_score, rank, level, False))
        if week > latest_week:
            if rank > level:
                events.append((*series, *arrival, risk_score, rank, level, True))
            latest_week, level = week, rank

    latest_arrivals = [
        first_arrivals[week] for week in sorted(first_arrivals)[-remembered_weeks:]
    ]
    state.update((level, *map(list, zip(*latest_arrivals))))
    if events:
        yield pd.DataFrame(events, columns=_STATE_OUTPUT_COLUMNS)

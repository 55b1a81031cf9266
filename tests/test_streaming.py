"""Streaming tests that stop each query after every delivery and replay previously stored data."""

from datetime import date, datetime, timedelta
from functools import partial
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from epiloom.cli import main
from epiloom.sources.tables import read_table_stream, read_table
from epiloom.streaming.scores import (
    _deduplicate_batches,
    _update_series_state,
    read_alert_crossings,
    start_alert_crossings,
)
from epiloom.streaming.stations import check_readings, aggregate_quality_counts
from tests.support import NAN, get_physical_plan, make_df, week


def test_duplicate_readings_count_once_and_are_partially_aggregated_before_shuffle(
    spark,
):
    reading = (
        1,
        7,
        "010101",
        "2023-02-30",
        45.0,
        9999.0,
        NAN,
        None,
        -999.0,
        datetime(2023, 1, 8, 23),
    )
    checked_df = check_readings(make_df(spark, "station_readings", [reading] * 200))
    assert aggregate_quality_counts(checked_df).collect() == [(7, week(0), 1, 1, 2, 2)]
    assert (
        "partial_first"
        in get_physical_plan(checked_df).partition(
            "Exchange hashpartitioning(reading_id"
        )[2]
    )


def reference_crossings(scores_df):
    ordered_df = scores_df.dropna(subset="risk_score").orderBy(
        "published_at", "epi_week_start", "revision"
    )
    state_by_series, expected = {}, []
    for row in ordered_df.collect():
        last_week, last_level = state_by_series.get(row[:2], (date.min, 0))
        level = sum(row.risk_score >= threshold for threshold in (0.4, 0.65, 0.8))
        if row.epi_week_start > last_week:
            state_by_series[row[:2]] = row.epi_week_start, level
            if level > last_level:
                expected.append(row[:5])
    assert expected
    return sorted(expected)


def collect_emitted_crossings(spark, output_dir):
    return sorted(
        row[:5] for row in read_alert_crossings(spark, str(output_dir)).collect()
    )


def test_series_state_updates_in_publication_order_without_pandas_sort(monkeypatch):
    def make_batch(*scores):
        columns = [
            "ubigeo",
            "disease",
            "published",
            "week",
            "revision",
            "risk_score",
            "level",
        ]
        return pd.DataFrame(
            [(*series_key, *score) for score in scores], columns=columns
        )

    series_key = ("010101", "dengue")
    state = Mock(exists=False)
    start_ts = 2**60 + 1
    revised_batch = make_batch(
        (start_ts + 2, 14, 1, 0.9, 3), (start_ts + 1, 7, 2, 0.1, 0)
    )
    initial_batch = make_batch((start_ts, 7, 1, 0.5, 1), (start_ts + 2, 14, 1, 0.9, 3))
    monkeypatch.setattr(pd.DataFrame, "sort_values", None)
    (crossings,) = _update_series_state(
        series_key, iter([revised_batch, initial_batch]), state, remembered_weeks=4
    )
    assert crossings[["week", "level", "previous_level"]].to_numpy().tolist() == [
        [7, 1, 0],
        [14, 3, 1],
    ]
    state.update.assert_called_once_with((3, [start_ts, start_ts + 2], [7, 14], [1, 1]))


def test_alert_state_is_bounded_and_scores_are_deduplicated_before_shuffle(
    spark, tmp_path
):
    def make_score_row(ubigeo, week_index):
        published_at = datetime(2023, 3, 1) + timedelta(weeks=week_index)
        return (
            ubigeo,
            "dengue",
            week(week_index),
            1,
            week_index * int(ubigeo) % 11 / 10,
            None,
            None,
            1,
            published_at,
        )

    for delivery in range(1, 4):
        cumulative_rows = [
            make_score_row(ubigeo, i)
            for ubigeo in ("010101", "020304")
            for i in range(10 * delivery)
        ]
        make_df(spark, "risk_scores", cumulative_rows * 500).coalesce(1).write.parquet(
            f"{tmp_path}/in/{delivery}"
        )
        stream_df = read_table_stream(spark, f"{tmp_path}/in", "risk_scores")
        start_alert_crossings(
            stream_df, str(tmp_path), remembered_weeks=4
        ).awaitTermination()
        state_df = (
            spark.read.format("statestore")
            .load(f"{tmp_path}/checkpoint")
            .select("value.groupState.week")
        )
        assert [len(row.week) for row in state_df.collect()] == [4, 4]
    assert collect_emitted_crossings(spark, tmp_path) == reference_crossings(
        make_df(spark, "risk_scores", cumulative_rows)
    )

    duplicates = pa.record_batch(
        dict.fromkeys(
            ["ubigeo", "disease", "published", "week", "revision"], [1] * 10_000
        )
    )
    assert [batch.num_rows for batch in _deduplicate_batches([duplicates] * 30)] == [1]


@pytest.mark.parametrize("files_per_batch", [None, 1, 2])
def test_out_of_order_files_produce_same_alerts_or_raise(
    spark, tiny_dir, tmp_path, files_per_batch
):
    scores_df = read_table(spark, tiny_dir, "risk_scores")
    landing_dir = f"{tmp_path}/landing"
    output_dir = str(tmp_path)
    scores_df.repartition(3).write.parquet(landing_dir)
    start_query = partial(
        start_alert_crossings,
        read_table_stream(spark, landing_dir, "risk_scores", files_per_batch),
        output_dir,
    )
    if files_per_batch is None:
        start_query().awaitTermination()
        assert collect_emitted_crossings(spark, output_dir) == reference_crossings(
            scores_df
        )
        return
    with pytest.raises(StreamingQueryException, match="goes back in published_at"):
        start_query().awaitTermination()
    with pytest.raises(ValueError, match="files-per-batch"):
        main(
            f"follow --stream alerts --landing {landing_dir} --output {output_dir} --files-per-batch 1".split(),
            spark,
        )
    if files_per_batch == 2:
        start_query(accept_disorder=True).awaitTermination()
        assert spark.read.json(f"{output_dir}/out-of-order").count() > 0


@pytest.mark.parametrize("delivery_size", [4, 100])
def test_crossings_ignore_duplicates_revisions_and_late_weeks(
    spark, tmp_path, delivery_size
):
    # Week, revision and score, in order of publication.
    published_scores = [
        (0, 1, 0.3),
        (1, 1, NAN),
        (1, 2, 0.5),
        (2, 1, 0.55),
        (2, 2, 0.9),
        (4, 1, 0.85),
        (3, 1, 0.1),
    ]
    published_scores += [(5, 1, 0.5), (4, 2, 0.99), (6, 1, 0.7)]
    rows = [
        (
            "010101",
            "dengue",
            week(week_index),
            revision,
            score,
            None,
            None,
            1,
            datetime(2023, 3, 1) + timedelta(hours=hour),
        )
        for hour, (week_index, revision, score) in enumerate(published_scores)
    ]
    for offset in range(0, len(rows), delivery_size):
        cumulative_rows = rows[: offset + delivery_size][::-1]
        make_df(spark, "risk_scores", cumulative_rows).write.parquet(
            f"{tmp_path}/landing/{offset}"
        )
        main(
            f"follow --stream alerts --landing {tmp_path}/landing --output {tmp_path}".split(),
            spark,
        )
    assert [
        row[2:]
        for row in read_alert_crossings(spark, str(tmp_path))
        .orderBy("epi_week_start")
        .collect()
    ] == [
        (week(1), 2, 0.5, "warning", None),
        (week(4), 1, 0.85, "critical", "warning"),
        (week(6), 1, 0.7, "alert", "warning"),
    ]

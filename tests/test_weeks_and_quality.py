from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from epiloom.functions.weeks import week_start_from_label, parse_date_prefix, parse_week
from tests.support import make_df


def test_parse_date_prefix_accepts_only_valid_leading_dates(spark):
    # Synthetic inputs, most of them intentionally malformed.
    date_strings = [
        "2024-02-29T10:00",
        "2023-02-30",
        "31/12/2022",
        " 2023-01-01",
        "2023-1-1 10",
        "0000-01-01",
        "",
        None,
    ]
    parsed_df = make_df(
        spark, "text string", [(text,) for text in date_strings]
    ).select(parse_date_prefix(col("text")))
    assert [day for (day,) in parsed_df.collect()] == [date(2024, 2, 29)] + [None] * 7


@pytest.mark.parametrize(
    "label",
    [
        "2021-W53",
        "2024-W00",
        "2024-W1",
        "2024-w10",
        "2024-W10\n",
        "0000-W01",
        "２０２４-W10",
    ],
)
def test_invalid_week_labels_are_rejected(spark, label):
    with pytest.raises(ValueError, match="week"):
        parse_week(label)
    assert spark.range(1).select(week_start_from_label(lit(label))).first()[0] is None

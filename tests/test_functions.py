from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loomhouse.functions import dates, money
from loomhouse.functions.orders import status_rank
from loomhouse.functions.text import digest, normalize_text
from loomhouse.operators.frames import create_small_df
from loomhouse.session import settings


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in create_small_df(spark, schema, rows).select(column).collect()
    ]


def test_commission_rounds_half_away_from_zero(spark):
    amounts = [
        (Decimal(text),) for text in ("4.99", "5.00", "25.00", "-5.00", "-14.99")
    ] + [(None,)]
    commissions = evaluate(
        spark, f"amount {money.MONEY_TYPE}", amounts, money.commission(F.col("amount"))
    )
    assert commissions == [0, 1, 3, -1, -1, None]


def test_mean_price_avoids_double_rounding(spark):
    # The first mean is 0.00499997, which would round up to 0.01 if first rounded to six decimal places.
    rows = [
        (Decimal("1499.99"), 300_000),
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (None, 0),
    ]
    means = evaluate(
        spark,
        f"sum {money.MONEY_TYPE}, n long",
        rows,
        money.mean_price(F.col("sum"), F.col("n")),
    )
    assert means == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_expressions_ignore_session_time_zone(spark, zone):
    days = [(date(1969, 12, 31),), (date(2023, 12, 31),), (date(2024, 1, 1),)]
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        periods = evaluate(
            spark,
            "day date",
            days,
            dates.month_number_to_period(dates.month_number("day")),
        )
        timestamps = evaluate(
            spark, "day date", days, dates.timestamp_ntz_literal(new_york_dst_gap_time)
        )
    assert periods == ["1969-12", "2023-12", "2024-01"]
    assert set(timestamps) == {new_york_dst_gap_time}


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        dates.timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=UTC))


def test_status_rank_requires_exact_match(spark):
    statuses = [
        ("created",),
        ("in progress",),
        ("delivery",),
        ("done",),
        ("Done",),
        ("",),
        (None,),
    ]
    assert evaluate(spark, "status string", statuses, status_rank("status")) == [
        1,
        2,
        3,
        4,
        0,
        0,
        0,
    ]


def test_normalize_text_lowercases_and_trims_only_spaces(spark):
    texts = [(" ÉMAIL ",), ("\tБорис",), ("  ",), (None,)]
    assert evaluate(spark, "text string", texts, normalize_text("text")) == [
        "émail",
        "\tборис",
        None,
        None,
    ]


def test_digest_distinguishes_nulls_column_boundaries_and_long_string_suffixes(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("a:b", ""),
        ("a", "b:"),
        (None, "a"),
        ("a", None),
        ("", "a"),
    ]
    rows += [("x" * 100_000 + suffix, "") for suffix in "yz"]
    digests = evaluate(spark, "a string, b string", rows, F.hex(digest(["a", "b"])))
    assert len(set(digests)) == len(rows)

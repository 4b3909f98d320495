import hashlib
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, IntegerType

from tallyguard.functions import accounts, clock
from tallyguard.functions.csv_fields import field_count, parse_field
from tallyguard.functions.money import money_sum
from tallyguard.functions.scores import fraud_score
from tests.support import configured


def each(spark, sql_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_masked_id_strips_prefix_letters_at_any_position_and_preserves_null(spark):
    ids = ["C123", "M123", "M1C2", "c1", "C", None]
    masked = each(spark, "string", ids, accounts.masked_id("value"))
    assert masked == [*map(digest, ["123", "123", "12", "c1", ""]), None]


def test_prefix_masked_and_keyed_ids_reduce_collisions(spark):
    ids = ["M1C2", "C1", "M1", None]
    assert each(spark, "string", ids, accounts.prefix_masked_id("value"))[0] == digest(
        "1C2"
    )
    # Dummy secret for testing only.
    keyed = each(spark, "string", ids, accounts.keyed_id("value", "pepper"))
    assert keyed == [*map(digest, ["pepperM1C2", "pepperC1", "pepperM1"]), None]
    with pytest.raises(ValueError, match="secret"):
        accounts.keyed_id("value", "")


def test_money_sum_is_exact_and_does_not_overflow(spark):
    assert each(spark, "double", [0.1, 0.2, None] * 1000, money_sum("value")) == [300.0]
    assert each(spark, "double", [1e30, 1e30], money_sum("value")) == [
        pytest.approx(2e30)
    ]
    assert each(spark, "double", [None], money_sum("value")) == [None]


def test_money_sum_preserves_fractional_cents(spark):
    assert each(spark, "double", [0.004] * 7, money_sum("value")) == [
        pytest.approx(0.028)
    ]


def test_steps_map_to_event_time_and_day(spark):
    steps = [1, 24, 25, 743, 0, 744, None, -(2**31)]
    hours = [datetime(2024, 1, d, h) for d, h in [(1, 0), (1, 23), (2, 0), (31, 22)]]
    assert each(spark, "int", steps, clock.event_time("value")) == hours + [None] * 4
    assert each(spark, "int", steps, clock.event_day("value")) == [
        1,
        1,
        2,
        31,
        0,
        0,
        0,
        0,
    ]


def test_timestamp_truncation_and_conversion_ignore_session_time_zone(spark):
    # The second timestamp falls in a DST gap in the session time zone.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 9, 29, 3, 0),
    ]
    expected_starts = [datetime(1969, 12, 31, 23, 45), timestamps[1]]
    window_start = clock.quarter_hour_start(clock.quarter_hour_index("value"))
    assert each(spark, "timestamp_ntz", timestamps, window_start) == expected_starts
    round_trip = clock.from_instant(clock.to_instant("value"))
    assert each(spark, "timestamp_ntz", timestamps, round_trip) == timestamps


def test_fraud_score_levels(spark):
    counts = [0, 1, 2, 3, 2**40]
    assert each(spark, "long", counts, fraud_score("value")) == [
        0.1,
        0.4,
        0.7,
        0.9,
        0.9,
    ]
    assert each(spark, "long", counts[:2], fraud_score(lit(0), "value")) == [0.1, 0.9]


def test_field_count_ignores_quoted_commas(spark):
    lines = ["", "a,", '"a,b",c', '"a"",""b",ü']
    assert each(spark, "string", lines, field_count("value")) == [1, 2, 2, 2]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "pattern"),
    [
        (IntegerType(), r"[+-]?[0-9]+"),
        (DoubleType(), r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"),
    ],
)
def test_parse_field_accepts_only_plain_numbers(spark, data_type, pattern, ansi):
    # All short strings over the relevant characters, plus some handwritten edge cases.
    inputs = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product("01+-.eEdFL ", repeat=n)
    ]
    inputs += [
        "NaN",
        "nan",
        "Infinity",
        "-INF",
        "+inf",
        "0x1p3",
        "0X1P3",
        "1D",
        "1f",
        "1_0",
        "１",
    ]
    expected = [
        float(text) if re.fullmatch(f" *{pattern} *", text) else None for text in inputs
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            each(spark, "string", inputs, parse_field("value", data_type)) == expected
        )


def test_money_sum_beyond_double_precision_is_independent_of_partitioning(spark):
    for partitions in (1, 7):
        df = spark.range(0, 10_001, 1, partitions).selectExpr(
            "if(id = 0, 1e15, 0.01D) AS value"
        )
        assert df.agg(money_sum("value")).first()[0] == 1e15 + 100

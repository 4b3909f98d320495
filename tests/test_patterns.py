"""Tests for fraud pattern detection and feed monitoring, with hand-computed expected results."""

from datetime import date

import pytest

from tallyguard.operators import monitoring
from tallyguard.operators.cleaning import clean
from tallyguard.operators.investigation import (
    detect_pass_through_days,
    detect_split_payments,
)
from tallyguard.plans import investigation
from tallyguard.plans.monitoring import report_revisions
from tests.support import at, bag, bronze, tx, write_tables

FIRST_DAY = date(2024, 1, 1)


def test_split_payments_require_amounts_below_threshold_and_same_recipient(spark):
    split_rows = [
        tx(amount=9999.99),
        tx(amount=0.01, ingestion_timestamp=at(minutes=50)),
    ]
    threshold_rows = [tx(amount=10000.0, nameDest="C3"), tx(amount=5.0, nameDest="C3")]
    fan_out_rows = [tx(amount=6000.0, nameDest=recipient) for recipient in ("C4", "C5")]
    result = detect_split_payments(
        clean(bronze(spark, split_rows + threshold_rows + fan_out_rows))
    )
    assert bag(result) == {(FIRST_DAY, "C1", "C2", 1, 2, 10000.0): 1}


def test_split_payments_use_sliding_hour_window_and_ignore_duplicates(spark):
    def make_payments(recipient, *amounts_and_minutes):
        return [
            tx(
                nameDest=recipient,
                amount=amount,
                ingestion_timestamp=at(minutes=minute),
            )
            for amount, minute in amounts_and_minutes
        ]

    rows = [
        *make_payments("resent", (6000.0, 10), (6000.0, 20)),
        *make_payments("midnight", (6000.0, 1430), (5000.0, 1445)),
        *make_payments("50 minutes", (6000.0, 14), (5000.0, 64)),
        *make_payments("an hour", (6000.0, 14), (5000.0, 74)),
    ]
    assert bag(detect_split_payments(clean(bronze(spark, rows)))) == {
        (date(2024, 1, 2), "C1", "midnight", 1, 2, 11000.0): 1,
        (FIRST_DAY, "C1", "50 minutes", 1, 2, 11000.0): 1,
    }


def test_event_time_distinguishes_equal_payments_from_duplicates(spark, tmp_path):
    event_times = [at(minutes=1), at(minutes=1), at(minutes=2), None, at(days=-19723)]
    rows = [tx(amount=5000.0, event_time=event_time) for event_time in event_times]
    result = investigation.split_payments(
        spark, write_tables(tmp_path, transactions_timed=rows)
    )
    assert bag(result, "window_count", "most_parts", "largest_sum") == {
        (1, 2, 10000.0): 1
    }


def test_pass_through_requires_most_inflow_to_leave_on_same_day(spark):
    inflows = [
        tx(amount=20000.0, nameDest=account) for account in ("fast", "slow", "saver")
    ]
    outflows = [
        tx(nameOrig="fast", amount=9000.0, type="CASH_OUT", step=24, isFraud=1),
        tx(nameOrig="fast", amount=9000.0),
        tx(nameOrig="slow", amount=20000.0, step=25),
        tx(nameOrig="saver", amount=17999.99),
    ]
    result = detect_pass_through_days(clean(bronze(spark, inflows + outflows)))
    assert bag(result) == {("fast", FIRST_DAY, 1, 20000.0, 2, 18000.0, 1): 1}


def test_pass_through_ignores_duplicates_and_outflows_before_inflow(spark):
    rows = [
        *(
            tx(amount=20000.0, nameDest=name, step=5)
            for name in ("early", "resent", "resent")
        ),
        tx(nameOrig="early", amount=20000.0, step=4),
        tx(nameOrig="resent", amount=7000.0, step=4),
        tx(nameOrig="resent", amount=19000.0, step=5),
    ]
    result = detect_pass_through_days(clean(bronze(spark, rows)))
    assert bag(result) == {("resent", FIRST_DAY, 1, 20000.0, 1, 19000.0, 0): 1}


def test_ingestion_gap_must_exceed_threshold(spark):
    df = bronze(
        spark, [tx(ingestion_timestamp=at(minutes=m)) for m in (0, 14, 44, 75, 80, 90)]
    )
    assert bag(monitoring.find_ingestion_gaps(df)) == {
        (at(minutes=44), at(minutes=75), 31.0, 2): 1
    }
    with pytest.raises(ValueError, match="at least 15"):
        monitoring.find_ingestion_gaps(df, 10)


def test_amount_drift_is_share_of_rows_shifted_between_buckets(spark):
    amounts_by_week = {0: [10.0, 10.0], 1: [10.0, 11.0, 12.0, 50000.0], 3: [10.0]}
    rows = [
        tx(amount=amount, ingestion_timestamp=at(weeks=week))
        for week, amounts in amounts_by_week.items()
        for amount in amounts
    ]
    drift = (
        monitoring.amount_drift(clean(bronze(spark, rows)))
        .orderBy("week_start")
        .collect()
    )
    assert [week.shifted_share for week in drift] == [None, 0.25, None]


def test_report_revisions_include_late_rows_corrections_and_deletes(spark, tmp_path):
    next_day = {"ingestion_timestamp": at(days=1)}
    data_dir = write_tables(
        tmp_path,
        transactions_raw=[tx(), tx(), tx(step=2), tx(step=2, amount=7.0, isFraud=1)],
        transactions_incoming=[
            row | next_day for row in (tx(isFraud=1), tx(amount=5.0), tx(step=3))
        ],
        transactions_restated=[tx(step=2, **next_day)],
    )
    assert bag(report_revisions(spark, data_dir)) == {(FIRST_DAY, 3, 4, 1, 1, 1, 1): 1}

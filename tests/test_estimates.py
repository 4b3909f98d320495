"""Test that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyguard.plans import estimates
from tallyguard.plans.shared_sql import clean_rows_sql, report, silver
from tests.support import read_table, sql


@pytest.fixture(params=["month_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=3)


def test_daily_distinct_accounts(spark, data_dir):
    _, exact = sql(
        data_dir,
        f"""SELECT transaction_date, transaction_type, total_transactions, unique_originators,
            unique_recipients FROM {report(silver())} ORDER BY ALL""",
    )
    rows = estimates.daily_unique_accounts_approx(spark, data_dir).collect()
    estimated = sorted(map(tuple, rows))
    assert estimated == [
        (*row[:3], approx_estimate(row[3]), approx_estimate(row[4])) for row in exact
    ]
    assert all(min(row[3:]) >= 1 for row in estimated)


def test_rolling_distinct_senders(spark, data_dir):
    _, daily_senders = sql(
        data_dir, f"SELECT DISTINCT transaction_date, nameOrig FROM {silver()}"
    )
    expected = []
    for as_of_date in sorted({day for day, _ in daily_senders}):
        window_rows = [
            (day, sender)
            for day, sender in daily_senders
            if 0 <= (as_of_date - day).days < 7
        ]
        days, senders = map(set, zip(*window_rows))
        cumulative_senders = {
            sender for day, sender in daily_senders if day <= as_of_date
        }
        expected.append(
            (
                as_of_date,
                len(days),
                approx_estimate(len(senders)),
                approx_estimate(len(cumulative_senders)),
            )
        )
    estimated = estimates.rolling_unique_accounts_approx(spark, data_dir).collect()
    assert sorted(map(tuple, estimated)) == expected


def test_amount_percentiles(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for tx_type, fraud_label, amount in sql(
        data_dir, f"SELECT type, isFraud, amount FROM {clean_rows_sql()}"
    )[1]:
        amounts_by_group[tx_type, fraud_label == 1].append(amount)
    estimated = estimates.amount_quantiles_approx(spark, data_dir).collect()
    assert len(estimated) == 5 * len(amounts_by_group)
    for row in estimated:
        amounts = sorted(amounts_by_group[row.type, row.is_fraud])
        target_rank = len(amounts) * row.percentile / 100
        tolerance = len(amounts) / 1000 + 1
        assert row.row_count == len(amounts)
        assert row.approx_amount in amounts
        assert bisect_left(amounts, row.approx_amount) + 1 <= target_rank + tolerance
        assert bisect_right(amounts, row.approx_amount) >= target_rank - tolerance


@pytest.mark.parametrize("column", ["nameOrig", "nameDest"])
def test_heavy_hitter_accounts(spark, data_dir, column):
    counts = Counter(
        row[column] for row in read_table(data_dir) if row[column] is not None
    )
    total = counts.total()
    heavy_hitters = estimates.heavy_accounts_approx(spark, data_dir).collect()
    heavy_hitters = {
        row.account_id: row for row in heavy_hitters if row.column_name == column
    }
    assert {
        account for account, count in counts.items() if count >= 0.005 * total
    } <= set(heavy_hitters)
    for account, row in heavy_hitters.items():
        assert counts[account] >= 0.004 * total
        assert abs(row.approx_count - counts[account]) <= 0.001 * total
        assert row.total_ids == total

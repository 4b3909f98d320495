"""Query tests on small inputs, with hand-computed results instead of a reference implementation."""

from datetime import date
from hashlib import sha256

from tallyguard.plans import investigation, masking, reports, velocity
from tests.support import at, bag, tx, write_tables


def test_period_rollup_counts_distinct_accounts_across_days_and_types(spark, tmp_path):
    rows = [
        tx(isFraud=1),
        tx(type="DEBIT", nameOrig="M1", nameDest="C3", ingestion_timestamp=at(days=6)),
        tx(amount=50.0, ingestion_timestamp=at(days=7)),
    ]
    jan_1, jan_8 = date(2024, 1, 1), date(2024, 1, 8)
    rollup = reports.report_period_rollup(
        spark, write_tables(tmp_path, transactions_raw=rows)
    )
    assert sorted(bag(rollup)) == [
        ("month", jan_1, "ALL", 3, 250.0, 1, 1 / 3, 1, 2),
        ("month", jan_1, "DEBIT", 1, 100.0, 0, 0.0, 1, 1),
        ("month", jan_1, "TRANSFER", 2, 150.0, 1, 0.5, 1, 1),
        ("week", jan_1, "ALL", 2, 200.0, 1, 0.5, 1, 2),
        ("week", jan_1, "DEBIT", 1, 100.0, 0, 0.0, 1, 1),
        ("week", jan_1, "TRANSFER", 1, 100.0, 1, 1.0, 1, 1),
        ("week", jan_8, "ALL", 1, 50.0, 0, 0.0, 1, 1),
        ("week", jan_8, "TRANSFER", 1, 50.0, 0, 0.0, 1, 1),
    ]


def test_each_environment_uses_its_own_thresholds_and_window_duration(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        transactions_raw=[
            tx(amount=10000.0),
            tx(amount=500.0, ingestion_timestamp=at(minutes=50)),
        ],
        job_settings=[
            {"environment": "plain", "velocity_window_hours": 25},
            {
                "environment": "wide",
                "velocity_window_hours": 2,
                "high_value_threshold": 500.0,
            },
            {"environment": "keen", "fraud_score_threshold": 0.4},
        ],
    )
    # The rows are two 15-minute slide intervals apart, so each is the only row in two windows.
    assert sorted(bag(velocity.velocity_by_environment(spark, data_dir))) == [
        ("keen", 0.1, 2, False),
        ("keen", 0.4, 4, True),
        ("plain", 0.1, 2, False),
        ("plain", 0.4, 4, False),
        ("wide", 0.4, 4, False),
        ("wide", 0.7, 6, True),
    ]


def test_threshold_curve_groups_tied_amounts(spark, tmp_path):
    labelled_amounts = [(5.0, 1), (10.0, 0), (10.0, 1), (30.0, 0), (99.0, None)]
    rows = [tx(amount=amount, isFraud=label) for amount, label in labelled_amounts]
    data_dir = write_tables(tmp_path, transactions_raw=rows)
    assert sorted(bag(velocity.high_value_threshold_curve(spark, data_dir))) == [
        (5.0, 4, 2, 0.5, 1.0),
        (10.0, 3, 1, 1 / 3, 0.5),
        (30.0, 1, 0, 0.0, 0.0),
    ]


def test_account_lookup_matches_sender_and_recipient_within_date_range(spark, tmp_path):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    data_dir = write_tables(
        tmp_path,
        transactions_raw=[
            tx(),
            tx(nameDest="M1", amount=7.0, ingestion_timestamp=at(days=1)),
        ],
        account_lookups=[
            {"lookup_id": 1, "account_id": "C1"},
            {
                "lookup_id": 2,
                "account_id": "1",
                "from_date": second_day,
                "to_date": second_day,
            },
            {
                "lookup_id": 3,
                "account_id": "C1",
                "from_date": second_day,
                "to_date": first_day,
            },
            {"lookup_id": 4},
        ],
    )
    token = sha256(b"1").hexdigest()
    assert sorted(bag(masking.masked_account_lookup(spark, data_dir))) == [
        (1, token, 2, 107.0, 1, 7.0),
        (2, token, 1, 7.0, 1, 7.0),
        (3, token, 0, 0.0, 0, 0.0),
        (4, None, 0, 0.0, 0, 0.0),
    ]


def test_cash_out_matches_from_0_to_24_hours_after_transfer(spark, tmp_path):
    cash_outs = [
        tx(
            type="CASH_OUT",
            nameOrig="C2",
            nameDest="C9",
            step=step,
            amount=amount,
            isFraud=label,
        )
        for step, amount, label in [
            (9, 100.0, 1),
            (10, 100.0, 0),
            (11, 99.0, 1),
            (34, 100.0, None),
        ]
    ]
    rows = [tx(step=10), tx(step=9), tx(step=35), *cash_outs]
    data_dir = write_tables(tmp_path, transactions_raw=rows)
    assert sorted(bag(investigation.transfer_cash_out_matches(spark, data_dir))) == [
        (9, "C1", "C2", 100.0, 0, 2, 9, True),
        (10, "C1", "C2", 100.0, 0, 2, 10, False),
    ]


def test_coarser_quasi_identifiers_reduce_linkage_risk(spark, tmp_path):
    rows = [
        tx(),
        tx(nameOrig="C7", step=2),
        tx(nameOrig="C8", amount=110.0),
        tx(amount=500.0),
    ]
    risk = masking.mask_linkage_risk(
        spark, write_tables(tmp_path, transactions_raw=rows)
    )
    assert sorted(bag(risk)) == [
        ("exact amount", 4, 2, 0.5),
        ("hour and amount in hundreds", 4, 2, 0.5),
        ("hour and exact amount", 4, 4, 1.0),
    ]

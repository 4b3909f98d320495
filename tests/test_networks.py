import random
from collections import Counter

import pytest

from tallyguard.operators import flows
from tallyguard.operators.rings import find_rings
from tallyguard.plans import investigation, investigation_sql
from tallyguard.sources.inputs import read_bronze
from tallyguard.sources.scratch import Scratch
from tests.support import assert_matches_sql, bag, bronze, read_table, tx, write_tables


@pytest.fixture
def saves(monkeypatch):
    """Record each saved intermediate result as a proxy for the iteration count."""
    calls, original_save = [], Scratch.save

    def counting_save(scratch, df, **metrics):
        calls.append(df)
        return original_save(scratch, df, **metrics)

    monkeypatch.setattr(Scratch, "save", counting_save)
    return calls


@pytest.fixture
def sparse_network_dir(tmp_path):
    rng = random.Random(3)
    rows = [
        tx(
            nameOrig=f"C{sender}",
            nameDest=f"C{sender + rng.choice([-1, 0, 1, 1, 1, 2])}",
            step=1 + sender // 40 + rng.choice([0, 0, 0, 0, 1]),
            isFraud=int(rng.random() < 0.3 and sender % 50 < 15),
        )
        for sender in rng.choices(range(300), k=900)
    ]
    return write_tables(tmp_path, transactions_raw=rows)


def chain(length, **fields):
    return [
        tx(nameOrig=f"C{n:04}", nameDest=f"C{n + 1:04}", **fields)
        for n in range(length)
    ]


def test_find_rings_converges_quickly_on_long_chain_and_hub(spark, saves):
    hub_edges = [tx(nameOrig="M0", nameDest=f"M{n}") for n in range(1000)]
    self_loop = [tx(nameOrig="self", nameDest="self")]
    rings_df = find_rings(bronze(spark, chain(2000) + hub_edges + self_loop))
    assert bag(rings_df.drop("account_id")) == {
        ("C0000", 2001, 2000, 200000.0): 2001,
        ("M0", 1000, 1000, 100000.0): 1000,
        ("self", 1, 1, 100.0): 1,
    }
    assert len(saves) < 30


def test_fraud_rings_match_sql_on_sparse_network(spark, sparse_network_dir):
    rings_df = investigation.fraud_rings(spark, sparse_network_dir)
    assert_matches_sql(rings_df, sparse_network_dir, investigation_sql.FRAUD_RINGS)


def test_trace_funds_converges_quickly_on_long_chain(spark, saves):
    fraud_tx = tx(nameOrig="victim", nameDest="C0100", step=4, isFraud=1)
    too_early_tx = tx(nameOrig="C1000", nameDest="innocent", step=4)
    reached_df = flows.trace_funds(
        bronze(spark, [*chain(1000, step=5), fraud_tx, too_early_tx])
    )
    assert bag(reached_df, "first_step", "direct_recipient") == {
        (4, True): 1,
        (5, False): 900,
    }
    assert len(saves) < 45


def test_shortcut_edges_preserve_reachability(spark, sparse_network_dir):
    reached_df = flows.trace_funds(read_bronze(spark, sparse_network_dir), plain_hops=0)
    assert_matches_sql(reached_df, sparse_network_dir, investigation_sql.TRACED_FUNDS)


def compute_expected_risk_rank(rows):
    rows = [
        row
        for row in rows
        if row["type"] == "TRANSFER"
        and (row["amount"] or 0) > 0
        and None not in (row["nameOrig"], row["nameDest"])
    ]
    accounts = {row[column] for row in rows for column in ("nameOrig", "nameDest")}
    seeds = {row["nameDest"] for row in rows if row["isFraud"] == 1}
    restart_ids = seeds or accounts
    restart_probs = {
        account: (account in restart_ids) / len(restart_ids) for account in accounts
    }
    outflow = Counter()
    for row in rows:
        outflow[row["nameOrig"]] += row["amount"]
    risk = restart_probs
    for _ in range(10):
        restart_mass = sum(
            p * (0.15 if account in outflow else 1) for account, p in risk.items()
        )
        next_risk = {account: restart_mass * p for account, p in restart_probs.items()}
        for row in rows:
            sender = row["nameOrig"]
            next_risk[row["nameDest"]] += (
                0.85 * risk[sender] * row["amount"] / outflow[sender]
            )
        risk = next_risk
    return seeds, risk


@pytest.fixture
def no_fraud_dir(tmp_path):
    return write_tables(tmp_path, transactions_raw=chain(5))


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "no_fraud_dir", "empty_dir"]
)
def test_risk_rank_matches_reference_personalized_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    seeds, expected_risk = compute_expected_risk_rank(read_table(data_dir))
    ranked = investigation.account_risk_rank(spark, data_dir).collect()
    assert {row.account_id for row in ranked if row.is_seed} == seeds
    assert {row.account_id: row.risk for row in ranked} == pytest.approx(
        expected_risk, rel=1e-9
    )

"""Small edge-case input tables with ties, boundary values, nulls and malformed text.

All IDs, lines and rules are synthetic. Values are sampled from short lists so that keys,
timestamps and amounts collide frequently.
"""

import random
from datetime import date, timedelta

from tallyguard.sources.schema import TRANSACTION_TYPES
from tests.support import TABLE_SCHEMAS, HEADER, make_landing_lines, at, csv_line, tx

TYPICAL_IDS = ["C1", "C1", "C1", "M1", "C2", "C3", "C4", "C12", "C1M2"]
EDGE_CASE_IDS = [
    None,
    "",
    "C",
    "c1",
    " C1",
    "C１",
    "C😀",
    "C�",
    'C"5,\n6\\',
    "C7\r\n",
    "C" + "9" * 3000,
]
EDGE_CASE_TYPES = [None, "", "transfer", " DEBIT", "DÉBIT", "ALL"]
STEPS = [1, 1, 2, 24, 25, 25, 26, 49, 50, 169, 337, 338, 504, 505, 673, 743]
EDGE_CASE_STEPS = [None, -1, 0, 744, 9999, 2**31 - 1, -(2**31)]
AMOUNTS = [
    0.01,
    0.1,
    0.2,
    9999.99,
    10000.0,
    10000.0,
    10000.01,
    200000.0,
    200000.01,
    1e11,
]
EDGE_CASE_AMOUNTS = [None, 0.0, -0.0, -10000.0]
BALANCES = [None, 0.0, 0.0, -0.01, 0.1, 0.3, 10000.0, 20000.0]
ONE_MICROSECOND = timedelta(microseconds=1)
DELAYS = [
    timedelta(minutes=m) for m in (0, 0, 15, 20, 45, 60, 60, 75, 120, 135, 1440, 5000)
]

EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",,,,,,,,,,",
    HEADER,
    "# not a comment",
    "1,TRANSFER",
    "1,TRANSFER,5,C1,0,0,C2,0,0,0,0,",
    "1,TRANSFER,5,C1,0,0,C2,0,0,0,0,x,y",
    '"1","DEBIT","1.5e4","C1","","0","C2,C3","0","0","1","0"',
    '1,DEBIT,"12,50",C1,0,0,C2,0,0,0,0',
    '1,DEBIT,7,"C""1",0,0,"C2\\",0,0,0,0',
    "+1,DEBIT,.5, C1 ,5.,-0,C\\2,1E+3,+2,0,0",
    " 1,DEBIT,2.5 ,C1,0,0,C2,0,0,0,0",
    "1,DEBIT,NaN,C1, ,Infinity,C2,0,0,0,0",
    "7.5,DEBIT,12d,C1,0x1p3,1f,C2,1e,--1,no,yes",
    "2147483648,DEBIT,0.005,C1,0,0,C2,0,0,0,99999999999",
    "１,DEBIT,１,C1,0,0,C2,0,0,0,0",
    "1,DEBIT,3,C 1,0,0,C\x852,0,0,0,0",
    "junk " * 5000,
    "x," * 30000,
]
FILE_NAMES = [
    "a.csv",
    "b c+d%20~e=f.csv",
    "_hidden.csv",
    ".dot",
    "ünï/çode*[1].csv",
    "",
    "z:1.csv",
]
FILE_NAMES += ["取引?" * 35 + ".csv", "取引?" * 35 + "2.csv"]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    raw = _generate_transactions(rng, 900)
    # Historical data may contain an invalid label only on rows that are dropped anyway.
    raw += [
        tx(nameOrig=None, isFraud=9),
        tx(amount=None, ingestion_timestamp=at(days=60)),
    ]
    incoming = _generate_transactions(rng, 150) + _generate_resent_rows(rng, raw, 150)
    incoming += [tx(isFraud=label, source_file=f"bad{label}.csv") for label in (2, -1)]
    incoming += [
        tx(source_file="bad2.csv"),
        tx(isFraud=9, nameDest=None, source_file="ok.csv"),
    ]
    restated_steps = (1, 25, 26, 0, None)
    restated = [
        row
        for row in _generate_resent_rows(rng, raw, 600)
        if row["step"] in restated_steps
    ]
    restated += [tx(step=3, nameOrig="C77"), tx(step=169, amount=None)]
    memos = [None, "", 'a "b",\r\nc', "ж" * 20000]
    return {
        "transactions_raw": raw,
        "transactions_incoming": incoming,
        "transactions_restated": restated,
        "transactions_extended": [
            {
                **row,
                "channel": rng.choice([None, "app"]),
                "fee": 0.5,
                "memo": rng.choice(memos),
            }
            for row in _generate_transactions(rng, 40)
        ],
        "transactions_timed": [
            {**row, "event_time": row["ingestion_timestamp"] if index % 20 else None}
            for index, row in enumerate(raw + incoming)
        ],
        "landing_lines": _generate_landing_lines(rng),
        "account_lookups": _generate_lookups(rng),
        "quality_rules": _rows_to_dicts(
            ("rule_id", "rule_set", "rule_name", "rule_condition", "on_violation"),
            (30, "a", "twice", "100 / step > 1", "fail"),
            (10, "a", "twice", "step <> 0", "drop"),
            (20, "b", "it's {odd}", "nameOrig <> nameDest", "DROP"),
            (25, "b", "unknown", "NULL", None),
            (40, "b", "labelled", "isFraud IS NOT NULL", "drop"),
            (50, "b", "bounded", "amount < 1e12", "fail"),
        ),
        "mask_policies": _rows_to_dicts(
            ("reader_role", "orig_treatment", "dest_treatment"),
            ("desk", "clear", "hash"),
            ("Desk", "keyed", None),
            ("o'dd `role`.x", "Clear", "redact"),
            ("", "hash", "keyed"),
        ),
        "job_settings": _rows_to_dicts(
            TABLE_SCHEMAS["job_settings"],
            ("default", None, None, None),
            ("long", 0.2, 24, 0.4),
            ("too long", 200000.0, 25, 0.95),
            ("", 0.0, 0, 0.0),
        ),
    }


def _rows_to_dicts(column_names, *rows):
    return [dict(zip(column_names, row)) for row in rows]


def _sample_value(rng, typical_values, edge_case_values):
    return rng.choice(edge_case_values if rng.random() < 0.12 else typical_values)


def _generate_transactions(rng, count):
    rows = []
    for _ in range(count):
        step = _sample_value(rng, STEPS, EDGE_CASE_STEPS)
        event_time = at(hours=(step if step in STEPS else rng.choice(STEPS)) - 1)
        row = tx(
            step=step,
            type=_sample_value(
                rng,
                [*TRANSACTION_TYPES, *["TRANSFER", "CASH_OUT"] * 2],
                EDGE_CASE_TYPES,
            ),
            amount=_sample_value(rng, AMOUNTS, EDGE_CASE_AMOUNTS),
            nameOrig=_sample_value(rng, TYPICAL_IDS, EDGE_CASE_IDS),
            oldbalanceOrg=rng.choice(BALANCES),
            newbalanceOrig=rng.choice(BALANCES),
            nameDest=_sample_value(rng, TYPICAL_IDS, EDGE_CASE_IDS),
            oldbalanceDest=rng.choice(BALANCES),
            newbalanceDest=rng.choice(BALANCES),
            isFraud=_sample_value(rng, [0], [1, None]),
            isFlaggedFraud=_sample_value(rng, [0, 1], [None, 2, -1]),
            ingestion_timestamp=event_time
            + rng.choice(DELAYS)
            + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND,
            source_file=rng.choice(["a.csv", "A.csv", "a.csv ", ""]),
        )
        rows += [row] * _sample_value(rng, [1], [2, 3])
    return rows


def _generate_resent_rows(rng, rows, count):
    corrections = [{}, {}, {"isFraud": 1}, {"isFraud": None}, {"newbalanceDest": None}]
    time_offsets = [
        -ONE_MICROSECOND,
        0 * ONE_MICROSECOND,
        0 * ONE_MICROSECOND,
        ONE_MICROSECOND,
        timedelta(days=3),
    ]
    return [
        {
            **row,
            **rng.choice(corrections),
            "ingestion_timestamp": row["ingestion_timestamp"]
            + rng.choice(time_offsets),
        }
        for row in rng.choices(rows, k=count)
    ]


def _generate_landing_lines(rng):
    lines = make_landing_lines("only_header.csv", at(days=2), [])
    for index, file_name in enumerate(FILE_NAMES):
        rows = [
            tx(
                type=rng.choice(TRANSACTION_TYPES),
                amount=rng.choice(AMOUNTS + EDGE_CASE_AMOUNTS),
                nameOrig=rng.choice(TYPICAL_IDS),
                isFraud=_sample_value(rng, [0], [1, None]),
            )
            for _ in range(25)
        ]
        csv_lines = [*map(csv_line, rows), *EDGE_CASE_LINES]
        rng.shuffle(csv_lines)
        lines += make_landing_lines(
            file_name,
            at(hours=23, minutes=30 * (index // 2)) - index % 2 * ONE_MICROSECOND,
            csv_lines,
        )
    rng.shuffle(lines)
    return lines


def _generate_lookups(rng):
    dates = [None, date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 22)]
    return [
        {
            "lookup_id": lookup_id,
            "account_id": rng.choice([*TYPICAL_IDS, *EDGE_CASE_IDS, "C404"]),
            "from_date": rng.choice(dates),
            "to_date": rng.choice(dates),
        }
        for lookup_id in range(80)
    ]

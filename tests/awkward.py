"""Synthetic input tables with deliberate data quality issues.

The data has many nulls, ties, boundary values, unusual strings, malformed CSV and JSON, orphaned foreign keys
and duplicates. Keys are skewed: one account and one subscription each own a third of the child rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from holdfast.schemas import FEATURE_TYPES, FEATURES, SOURCE_TABLES, TABLES

DAYS = [
    *(
        date(2024, 7, 3),
        date(2024, 7, 4),
        date(2024, 10, 1),
        date(2024, 10, 2),
        date(2024, 12, 31),
    ),
    *(
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 3, 10),
        date(2024, 8, 15),
        date(2025, 1, 14),
        date(1969, 12, 31),
    ),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=2, minutes=30),
    timedelta(hours=23, minutes=59, seconds=59),
]
NAMES = [
    *("Acme", "", " padded ", "#1", "null", "😀" * 101),
    *('say "hi", twice', "two\nlines", "cr\rlf\r\n", "back\\slash\\"),
]
VALUE_CHOICES = {
    "account_name": NAMES,
    "feedback_text": [*NAMES, 'long "quoted",\n' * 2000],
    "industry": [
        "DevTools",
        "DevTools",
        "FinTech",
        "FinTech",
        "fintech",
        "",
        "😀",
        "Ａ",
    ],
    "country": ["NA", "US", "elevenchars"],
    "referral_source": ["ads", "partner", "ads ", ""],
    "plan_tier": ["Basic", "Basic", "Pro", "Pro", "Enterprise", "pro"],
    "billing_frequency": ["monthly", "annual", "Monthly"],
    "feature_name": ["board", "Board", "board ", "", "wiki", "form", "alert"],
    "priority": ["low", "high", "urgent", "High"],
    "reason_code": ["pricing", ""],
    "usage_duration_secs": [0, 30, 45, -600, 20_000, 115_320, 187_080],
    "score": [
        0.0,
        0.15,
        0.35,
        0.4,
        0.5,
        0.55,
        0.6,
        0.7,
        0.7,
        0.85,
        0.8999999999999999,
        1.0,
    ],
    "run_name": [
        "v3_random_forest",
        "retrain_challenger",
        "retrain_rejected",
        "no_drift_skipped",
        "Retrain",
        "",
    ],
    "model_type": ["random_forest"],
    "drift_verdict": ["no_drift"],
    "auc_roc": [0.0, 0.6, 0.7],
    "int": [0, 0, 1, 2, 3, 7, -2, 2**31 - 1],
    "bigint": [0, 1, 2, 3, 40],
    "double": [0.0, 0.0, 0.125, 0.5, 2.5, 99.75, -12.25],
    "boolean": [True, False, False],
    "date": DAYS,
    "timestamp_ntz": [
        datetime(day.year, day.month, day.day) + time
        for day in DAYS
        for time in TIMES_OF_DAY
    ],
}
CAST_EDGE_CASES = [
    *(
        "2024-02-30",
        "2024-2-3",
        "2024-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00",
    ),
    *(
        "TRUE",
        "1",
        "0",
        "yes",
        " 1",
        "1\n",
        "3.0",
        "3.00",
        "3.5",
        "-0",
        "007",
        "2147483648",
        "1e3",
        "NaN",
        "$12.00",
    ),
]
PAYLOADS = [
    *(
        None,
        "",
        "null",
        "[]",
        "7",
        "{}",
        '{"seats": 1} x',
        '{"seats": 1}]',
        "{'seats': 1}",
        '{"seats": 01}',
    ),
    *(
        '{"seats": 1',
        '{"seats": null}',
        '{"seats": true}',
        '{"seats": [1]}',
        '{"seats": "1e3"}',
        '{"seats": ""}',
    ),
    *(
        '{"seats": " 1"}',
        '{"Seats": "x", "note": null}',
        ' {"seats": 1e0, "avg_mrr": -2.5E-1}\n',
        "{}, {}",
    ),
    *(
        '{"customers": []}',
        '{"customers": null}',
        '{"customers": {}}',
        '{"customers": [{}, 1]}',
    ),
    *(
        '{"customers": [null]}',
        '{"customers": [{}, {}], "seats": "x"}',
        '{"customers": "[]"}',
        '"{}"',
    ),
]
MODEL_INPUTS = [
    "seats",
    "retired_input",
    "avg_mrr",
    "usage_trend_ratio",
    "churn_flag",
    "ticket_count",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = _make_source_rows(rng)
    tables["csv_records"] = _make_csv_records(rng, _make_source_rows(rng))
    tables["baseline_features"] = [
        {
            **_random_feature_row(rng, nulls=0),
            "account_id": f"B{n}",
            "churn_flag": int(n % 4 == 0),
        }
        for n in range(80)
    ]
    incoming = [
        {
            **_random_feature_row(rng, nulls=0.2),
            "avg_mrr": 500.0 + n,
            "max_mrr": None,
            "has_upgrade": None,
            "is_trial": 1,
        }
        | {"row_id": n, "received_at": rng.choice(VALUE_CHOICES["timestamp_ntz"][:12])}
        for n in range(64)
    ]
    tables["incoming_features"] = incoming + incoming[:3] * 10
    requests = _make_requests(rng)
    tables["score_requests"] = requests + requests[-4:] * 2
    tables["model_runs"] = [
        _random_row(
            rng,
            "model_runs",
            run_id=f"R{n}",
            start_time=datetime(2024, 1, 1 + n % 9),
            registered=n % 4 == 1,
        )
        for n in range(26)
    ]
    scores = [
        _random_row(
            rng,
            "score_log",
            score_id=n,
            account_id=_random_foreign_key(rng, "A", 70),
            run_id=f"R{rng.randrange(26)}",
        )
        | {"scored_at": rng.choice(VALUE_CHOICES["timestamp_ntz"][:9])}
        for n in range(1500)
    ]
    tables["score_log"] = scores + scores[:40]
    tables["model_registry"] = registry(rng)
    tables["account_history"] = [
        _random_row(
            rng,
            "account_history",
            change_id=change_id,
            account_id=_random_foreign_key(rng, "A", 70),
        )
        for change_id in rng.sample(range(1000), 300)
    ]
    return tables


def registry(rng: random.Random) -> list[dict]:
    """Build registry rows for a logistic regression and a random forest with unbalanced trees and unordered nodes."""

    def build_subtree(tree: int, node: int) -> list[dict]:
        if tree == 0 or node > 200 or (node > 1 and rng.random() < 0.45):
            return [
                {
                    "tree": tree,
                    "node": node,
                    "probability": rng.choice([0.0, 0.25, 0.5, 1.0, 1.0]),
                }
            ]
        split = {
            "tree": tree,
            "node": node,
            "feature": rng.choice(MODEL_INPUTS),
            "threshold": rng.choice([0, 1, 2.5]),
        }
        return [
            *build_subtree(tree, 2 * node + 1),
            split,
            *build_subtree(tree, 2 * node),
        ]

    terms = [
        {"feature": name, "center": 1.0, "spread": 4.0, "weight": rng.uniform(-1, 1)}
        for name in MODEL_INPUTS
    ]
    nodes = [node for tree in (5, 0, 9, 2) for node in build_subtree(tree, 1)]
    defaults = {"features": MODEL_INPUTS, "intercept": 0.0, "terms": [], "nodes": []}
    return [
        defaults
        | {
            "model_version": 10,
            "run_id": "R5",
            "model_type": "random_forest",
            "nodes": nodes,
        },
        defaults
        | {
            "model_version": 9,
            "run_id": "R1",
            "model_type": "logistic_regression",
            "terms": terms,
        },
    ]


def _random_row(rng: random.Random, table_name: str, **overrides) -> dict:
    return {
        column: (
            None
            if rng.random() < 0.15
            else rng.choice(VALUE_CHOICES.get(column) or VALUE_CHOICES[data_type])
        )
        for column, data_type in TABLES[table_name].items()
        if column not in overrides
    } | overrides


def _random_foreign_key(rng: random.Random, prefix: str, count: int) -> str | None:
    hot_key = f"{prefix}0"
    regular_key = f"{prefix}{rng.randrange(8, count)}"
    wrong_case_key = f"{prefix.lower()}9"
    return rng.choices([hot_key, regular_key, wrong_case_key, None], [10, 18, 1, 1])[0]


def _make_source_rows(rng: random.Random) -> dict[str, list[dict]]:
    load_seqs = rng.sample(range(-(2**62), 2**62, 2**50), 700)
    return {
        "accounts": [
            _random_row(rng, "accounts", account_id=f"A{n}") for n in range(60)
        ],
        "subscriptions": [
            _random_row(
                rng,
                "subscriptions",
                subscription_id=f"S{n}",
                account_id=_random_foreign_key(rng, "A", 65),
            )
            for n in range(150)
        ],
        "feature_usage": [
            _random_row(
                rng,
                "feature_usage",
                usage_id=f"U{rng.randrange(900)}",
                subscription_id=_random_foreign_key(rng, "S", 160),
            )
            | {"load_seq": load_seq}
            for load_seq in load_seqs
        ],
        "support_tickets": [
            _random_row(
                rng,
                "support_tickets",
                ticket_id=f"T{n}",
                account_id=_random_foreign_key(rng, "A", 65),
            )
            for n in range(350)
        ],
        "churn_events": [
            _random_row(
                rng,
                "churn_events",
                churn_event_id=f"C{n}",
                account_id=_random_foreign_key(rng, "A", 65),
            )
            for n in range(40)
        ],
    }


def _make_csv_records(rng: random.Random, sources: dict[str, list[dict]]) -> list[dict]:
    records = []
    for table in SOURCE_TABLES:
        columns = list(table.columns)
        headers = [columns, columns[::-1], columns[:-2] + ["unexpected"]]
        for row in sources[table.name] + sources[table.name][:15]:
            header = rng.choice(headers)
            buffer = io.StringIO()
            fields = [
                rng.choice(CAST_EDGE_CASES) if rng.random() < 0.04 else row.get(name)
                for name in header
            ]
            csv.writer(
                buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            line = buffer.getvalue()[:-2]
            malformed_line = rng.choice(
                [line + ",", '"' + line, line + '"x', line[: len(line) // 2], ""]
            )
            records.append(
                {
                    "source_table": table.name,
                    "file_name": f"{table.name}/{headers.index(header)}.csv",
                    "header_line": ",".join(header),
                    "csv_text": malformed_line if rng.random() < 0.08 else line,
                }
            )
    rng.shuffle(records)
    return [record | {"record_id": 3 * n} for n, record in enumerate(records)]


def _random_feature_row(rng: random.Random, nulls: float) -> dict:
    row = {
        name: rng.choice(VALUE_CHOICES["bigint" if data_type == "int" else data_type])
        for name, data_type in FEATURE_TYPES.items()
    }
    row |= {
        "is_trial": rng.randrange(2),
        "plan_tier_encoded": rng.randrange(4),
        "referral_ads": 0,
    }
    row |= {
        "error_rate": 0.1,
        "trial_ratio": rng.choice([0.01, 0.02]),
        "max_mrr": row["avg_mrr"],
    }
    row |= {
        "total_arr": 1e6 - 12 * row["avg_mrr"],
        "sub_velocity": row["avg_mrr"] * 2**-30,
    }
    return {
        name: None if rng.random() < nulls else value for name, value in row.items()
    }


def _make_requests(rng: random.Random) -> list[dict]:
    def make_customer() -> dict:
        names = rng.sample(MODEL_INPUTS, 3) + rng.sample(FEATURES, 3)
        return {
            name: rng.choice([0, 1, 3, 2.5, "2", "-0.50", 10**30]) for name in names
        }

    single_payloads = [json.dumps(make_customer()) for _ in range(8)]
    batch_payloads = [
        json.dumps({"customers": [make_customer() for _ in range(size)]})
        for size in (1, 3, 12)
    ]
    requests = [
        (path, payload)
        for payload in PAYLOADS + single_payloads + batch_payloads
        for path in ("/predict", "/predict/batch")
    ]
    return [
        {
            "request_id": n,
            "received_at": rng.choice(VALUE_CHOICES["timestamp_ntz"]),
            "endpoint": path,
            "payload": payload,
        }
        for n, (path, payload) in enumerate([("/health", "{}"), *requests])
    ]

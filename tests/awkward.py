"""A small edge-case dataset for all input tables: ties, duplicates, hot keys, invalid values and adversarial strings.

All data is synthetic, including the malformed CSV and JSON and the SQL-like strings.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapsewatch.features import FEATURE_NAMES, FEATURES
from lapsewatch.kernels.trees import NODE_FIELDS
from tests import brute_force

NAN, INF = float("nan"), float("inf")
SERVING_VERSION = "it's ${model} v2\\"
EDGE_CASE_TEXTS = [
    None,
    "",
    " Yes",
    "yes",
    "Unknown",
    "Sí",
    "Si\N{COMBINING ACUTE ACCENT}",
    "Ｙes",
    "💳",
    "*",
    "x" * 3000,
]
EDGE_CASE_TEXTS += ["'); DROP ${a}\\"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1d",
    "0x1F",
    "1,204.50",
    "１２",
    "1e3",
    ".5",
    "640.",
    " +7 ",
    "1e999",
    "5\n",
]

QUANTILES = [0.0, 0.0, None, 0.2, NAN, 0.35, 0.35, 0.9, INF, 1.0, 7.0]

VALID_FEATURES = {
    **{feature.name: feature.domain[0] for feature in FEATURES if feature.is_category},
    **{
        "SeniorCitizen": 1,
        "tenure": 12,
        "MonthlyCharges": 95.75,
        "TotalCharges": 1149.0,
    },
}


def make_valid_customer(rng: random.Random) -> dict:
    """Return random valid feature values, keyed by the names used in files and requests."""
    values = {
        f.name: rng.choice(f.domain or range(min(f.limits[1], 80) + 1))
        for f in FEATURES
    }
    return {
        **values,
        "MonthlyCharges": rng.randint(1800, 15000) / 100,
        "TotalCharges": rng.randint(0, 900000) / 100,
    }


def make_timestamp(rng: random.Random, days: int = 75) -> datetime:
    """Return a random timestamp shortly before 2025. About a third of calls return the same value, to create ties."""
    if rng.random() < 1 / 3:
        return datetime(2024, 12, 2)
    return datetime(2025, 1, 1) - timedelta(
        days=5 * rng.randrange(days // 5), microseconds=rng.randrange(10**10)
    )


def customers(rng: random.Random) -> list[dict]:
    edge_cases = [
        {name: text}
        for text in EDGE_CASE_TEXTS
        for name in ("gender", "Contract", "PaymentMethod")
    ]
    edge_cases += [{"TotalCharges": text} for text in EDGE_CASE_NUMBERS]
    edge_cases += [
        {"MonthlyCharges": value}
        for value in (None, NAN, INF, -INF, -0.0, -5.0, 500.0, 500.01, 1e6)
    ]
    edge_cases += [{"tenure": value} for value in (None, -1, 0, 120, 121)] + [
        {"SeniorCitizen": value} for value in (None, 2)
    ]
    edge_cases += [
        {"tenure": 72, "MonthlyCharges": 0.0, "TotalCharges": 0},
        {"tenure": 1, "TotalCharges": 500},
    ]
    features = [
        {**make_valid_customer(rng), **overrides}
        for overrides in edge_cases + [{}] * 90 + [dict.fromkeys(FEATURE_NAMES)]
    ]
    features += [VALID_FEATURES] * 70
    rng.shuffle(features)
    return [
        {
            "id": -3 if index == 0 else 2**33 + 7 * index,
            **{name.lower(): values[name] for name in FEATURE_NAMES},
            "totalcharges": (
                None if values["TotalCharges"] is None else str(values["TotalCharges"])
            ),
            "is_processed": int(rng.random() < 0.8),
            "created_at": make_timestamp(rng),
            "market_id": (
                100 + index if index < 4 else rng.choice([1, 1, 1, 2, 3, 2**40, None])
            ),
        }
        for index, values in enumerate(features)
    ]


def packages(customer_rows: list[dict]) -> list[dict]:
    model_packages = []
    for seed, (version, low, high) in enumerate(
        [("model_v1", None, None), (SERVING_VERSION, 0.42, 0.62), ("Z", 0.5, 0.5)]
    ):
        feature_params = [
            {
                "name": feature.name,
                "classes": (
                    sorted([*feature.domain, *EDGE_CASE_TEXTS[1::2] * (seed == 1)])
                    if feature.is_category
                    else []
                ),
                "median": 1.0 + seed,
                "mean": 0.25 * index,
                "scale": 0.5 + seed,
            }
            for index, feature in enumerate(FEATURES)
        ]
        package = {
            "model_version": version,
            "cutoff": 0.54,
            "global_min": low,
            "global_max": high,
            "features": feature_params,
        }
        nodes = brute_force.grow_forest(
            brute_force.prepare(customer_rows, package), seed, n_trees=12, sample_size=8
        )
        model_packages.append({**package, "nodes": nodes[::-1]})
    return model_packages


def make_csv_files(rng: random.Random) -> dict[int, list[str]]:
    def make_line(columns, **overrides):
        values = {
            **make_valid_customer(rng),
            "Churn": rng.choice(["Yes", "No", "No", "yes", ""]),
            **overrides,
        }
        return ",".join(str(values.get(name, "x")) for name in columns)

    def quote_fields(text):
        return '"' + text.replace(",", '","') + '"'

    header = ["customerID", *FEATURE_NAMES, "Churn"]
    reordered_header = ["Note", *reversed(FEATURE_NAMES), "", "Zeta", "Älter", "Note"]
    fields = [
        '""',
        '"a, b"',
        '"say ""hi"""',
        'a"b',
        '"open',
        '"a"b',
        '""""',
        " ",
        '" "',
        "\\",
        "#",
        '""' * 5001,
    ]
    edge_cases = [make_line(header, Contract=field) for field in fields] + [
        make_line(header, Churn='"Yes')
    ]
    edge_cases += [
        make_line(header, TotalCharges=text) for text in EDGE_CASE_NUMBERS[1:-1]
    ] + [make_line(header, MonthlyCharges="NaN")]
    edge_cases += [
        make_line(header, tenure=text)
        for text in (
            "12.0",
            "12.5",
            "1e1",
            "2147483647",
            "2147483648",
            "-2147483648",
            "",
        )
    ]
    edge_cases += [
        "",
        " ",
        ",",
        ",".join(header),
        make_line(header) + ",",
        make_line(header[:-1]),
    ] + [make_line(header)] * 3
    return {
        1: [",".join(header), *edge_cases, *(make_line(header) for _ in range(60))],
        -4: [
            "\N{BYTE ORDER MARK}" + quote_fields(",".join(FEATURE_NAMES)),
            quote_fields(make_line(FEATURE_NAMES)),
        ],
        2
        ** 35: [
            ",".join([*reordered_header, "tenure"]),
            *(make_line(reordered_header) + ",999" for _ in range(5)),
        ],
        5: [",".join(header).replace("tenure", "Tenure"), make_line(header)],
        6: [",".join(header)],
        7: ["", make_line(header)],
    }


def make_request_bodies(rng: random.Random) -> list[tuple[str, str | None]]:
    valid = json.dumps(VALID_FEATURES)
    tenures = (12.0, 12.5, "12", " 12 ", "1e1", 1e1, 121, -1, True, None, [3], "", "1d")
    edge_cases = [{"tenure": value} for value in tenures]
    edge_cases += [
        {"gender": value}
        for value in ("male", "Male ", 1, None, ["Male"], {"a": "Male"})
    ]
    edge_cases += [
        {"TotalCharges": 100000},
        {"TotalCharges": 100000.01},
        {"Tenure": 999},
        {"customers": [7]},
    ]
    edge_cases += [
        {"old": {"tenure": 999}},
        {"_seal": 5},
        {"note": '"[ ] }'},
        {"gender": "x", "MonthlyCharges": "NaN"},
    ]
    single_bodies = [
        json.dumps({**make_valid_customer(rng), **overrides})
        for overrides in edge_cases + [{}] * 12
    ]
    single_bodies += [
        valid,
        json.dumps(VALID_FEATURES, indent=2, sort_keys=True),
        valid.replace("Male", "M\\u0061le"),
        f" {valid}\n",
    ]
    single_bodies += [
        valid.replace('"tenure"', '"t\\u0065nure"'),
        valid.replace('"gender"', '"Gender"'),
        "{}",
    ]
    single_bodies += [
        valid[:-1] + ', "tenure": 999}',
        '{"tenure": 999, ' + valid[1:],
        valid[:-1] + ', "tenure": null}',
    ]
    single_bodies += [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid}]",
        "7",
        '"text"',
        valid[:-9],
        valid.replace('"', "'"),
    ]
    single_bodies += [
        valid + suffix
        for suffix in (" x", "]", "}", ",", valid, f",{valid}", ',{"_seal":1}]')
    ]
    customer_lists = [
        f"[{valid}]",
        "[]",
        f"[{valid},{valid}]",
        f"[{valid},{{}}]",
        f"[{valid},7]",
        f"[{valid},null]",
        f"[[{valid}]]",
    ]
    customer_lists += [
        "null",
        valid,
        json.dumps(f"[{valid}]"),
        '"[]"',
        '"\\u005b]"',
        '[""]',
        json.dumps([valid]),
    ]
    customer_lists += [
        f'7, "customers": [{valid}]',
        f'[{valid}], "customers": 7',
        f"[{single_bodies[1]},{single_bodies[13]}]",
    ]
    customer_lists += [json.dumps([make_valid_customer(rng) for _ in range(25)])]
    batch_bodies = [
        f'{{"customers": {customer_list}}}' for customer_list in customer_lists
    ] + [valid, "{}", None, f'{{"Customers": [{valid}]}}']
    single_requests = [
        (route, body) for route in ("predict", "explain") for body in single_bodies
    ]
    return single_requests + [("predict-batch", body) for body in batch_bodies]


def make_comparison_bodies() -> list[tuple[str | None, tuple[str, str] | None]]:
    """Return request bodies paired with the invalid features of customers A and B, or with None if malformed."""
    customer = json.dumps(VALID_FEATURES)
    other_customer = json.dumps(make_valid_customer(random.Random(3)))

    def make_body(a, b, extra_fields=""):
        return f'{{"customer_b": {b}, "customer_a": {a}{extra_fields}}}'

    accepted = [
        make_body(customer, other_customer),
        make_body(other_customer, customer),
        make_body(customer, customer, ', "note": {"customer_a": "{"}'),
    ]
    accepted += [
        make_body("7", other_customer, f', "customer_a": {customer}'),
        make_body(customer.replace("Male", "M\\u0061le"), f"\n {other_customer}"),
    ]
    invalid = [
        (
            make_body(
                customer, json.dumps({**VALID_FEATURES, "gender": "{", "tenure": 12.5})
            ),
            ("", "gender,tenure"),
        )
    ]
    invalid += [(make_body("{}", customer), (",".join(FEATURE_NAMES), ""))]
    invalid += [
        (make_body(customer[:-1] + ', "tenure": -1}', customer), ("tenure", ""))
    ]
    malformed = [
        make_body(customer, value)
        for value in (
            "null",
            "7",
            f"[{customer}]",
            json.dumps(customer),
            '"\\u007b}"',
            '""',
        )
    ]
    valid = accepted[0]
    malformed += [
        None,
        "",
        customer,
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid.replace("_b", "_B"),
    ]
    return [
        *((body, ("", "")) for body in accepted),
        *invalid,
        *((body, None) for body in malformed),
    ]


def runs(rng: random.Random, versions: list[str]) -> list[dict]:
    def sample_metric(*choices):
        return (
            rng.choice([None, NAN, INF]) if rng.random() < 0.1 else rng.choice(choices)
        )

    return [
        {
            "run_id": run_id,
            "model_version": rng.choice(versions),
            "mean_anomaly_score": sample_metric(0.4, 0.40001, rng.random()),
            "std_anomaly_score": sample_metric(0.2),
            "anomaly_rate_pct": sample_metric(
                4.99,
                5.0,
                15.0,
                15.0,
                17.123,
                40.0,
                40.01,
                100 * rng.random(),
                20.0,
                21.0,
            ),
            "ks_distance": sample_metric(0.0, 0.01, 0.02, 0.15, 0.1501, 0.3, 0.3001),
            "trend_score": sample_metric(0.4999, 0.5, 1.0),
            "total_records_scored": rng.choice([None, 1000]),
            "status": rng.choice(
                ["GOOD", "WARNING", *["DEGRADED"] * 6, "degraded", " GOOD", "", None]
            ),
            "logged_at": make_timestamp(rng),
        }
        for run_id in rng.sample(range(2**34, 2**34 + 1000), 150)
    ]


def make_orders(rng: random.Random) -> list[dict]:
    """Generate an orders table whose schema is unrelated to the customer data."""
    return [
        {
            "o_orderkey": key,
            "o_orderstatus": rng.choice(["F", "F", "O", "P", None, "Unknown"]),
            "o_totalprice": rng.choice(
                [None, NAN, -INF, 0.0, 1e9, *(rng.expovariate(1e-5) for _ in range(20))]
            ),
            "o_orderdate": rng.choice(
                [
                    None,
                    datetime(1969, 12, 31, 23),
                    *(make_timestamp(rng) for _ in range(10)),
                ]
            ),
            "o_orderpriority": rng.choice(EDGE_CASE_TEXTS),
            "o_comment": "no feature",
        }
        for key in [-5, *rng.sample(range(2**40), 249)]
    ]


@cache
def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    customer_rows = customers(rng)
    ids = [customer["id"] for customer in customer_rows]
    versions = [
        "model_v1",
        SERVING_VERSION,
        "Z",
        "model_v007",
        "model_vmodel_v9",
        "model_v" + "9" * 19,
        "legacy",
        "",
        "11\n",
    ]

    def make_registry_fields(model_versions):
        notes = rng.choice([None, "GOOD one", "good", "NOT GOOD", "line\nbreak"])
        path = f"store/{rng.randrange(99)}"
        record_count = rng.randrange(9000)
        return {
            "model_version": rng.choice(model_versions),
            "model_path": path,
            "trained_on_records": record_count,
            "notes": notes,
        }

    def add_duplicates(rows):
        return rows + rows[:5] + rows[:1] * (len(rows) // 2)

    entries = [
        {
            "entry_id": key,
            **make_registry_fields(versions),
            "is_active": int(key % 4 == 0),
            "training_date": make_timestamp(rng, 50),
        }
        for key in rng.sample(range(1000), 30)
    ]
    latest_entry = {
        **entries[0],
        "training_date": datetime(2025, 1, 1),
        "model_path": None,
    }
    entries += [
        {
            **latest_entry,
            "entry_id": 2000,
            "model_version": "Z",
            "is_active": 1,
            "notes": None,
        }
    ]
    entries += [
        {
            **latest_entry,
            "entry_id": 2001,
            "model_version": SERVING_VERSION,
            "is_active": 1,
        }
    ]
    entries += [
        {
            **entries[-1],
            "entry_id": 1999,
            "is_active": 0,
            "training_date": datetime(2025, 2, 1),
        }
    ]
    lines = [
        (file_id, *line)
        for file_id, texts in make_csv_files(rng).items()
        for line in enumerate(texts)
    ]
    lines += [(8, 3, "a file without a header")]
    return {
        "raw_customers": customer_rows,
        "model_packages": packages(customer_rows),
        "model_registry": entries,
        "model_metrics": runs(rng, versions),
        "upload_lines": [
            dict(zip(("file_id", "line_no", "line_text"), line))
            for line in reversed(lines)
        ],
        "api_requests": add_duplicates(
            [
                {
                    "request_id": key,
                    "received_at": make_timestamp(rng),
                    "caller_id": rng.choice([1, 1, 2, None]),
                    "route": route,
                    "body": body,
                }
                for key, (route, body) in enumerate(make_request_bodies(rng))
            ]
        ),
        "compare_pairs": add_duplicates(
            [
                {
                    "pair_id": key,
                    "id_a": id_a,
                    "id_b": id_b,
                    "received_at": make_timestamp(rng),
                }
                for key, (id_a, id_b) in enumerate(
                    [
                        (None, ids[1]),
                        (ids[1], 5),
                        (None, None),
                        (ids[2], ids[2]),
                        (ids[3], ids[4]),
                        (ids[4], ids[3]),
                    ]
                    + [(rng.choice(ids), ids[0]) for _ in range(20)]
                )
            ]
        ),
        "timeline_requests": add_duplicates(
            [
                {
                    "timeline_id": key,
                    "churn_risk_score": rng.choice(
                        [0.0, 0.5, 50.0, 50.001, 98.7, 100.0, 100.1, None, NAN]
                    ),
                    "contract": rng.choice(
                        [
                            *["Month-to-month", "One year", "Two year"] * 2,
                            "one year",
                            None,
                        ]
                    ),
                    "tenure": rng.choice([0, 10, 37, 38, 120, 121, None]),
                    "monthly_charges": rng.choice(
                        [0.0, 70.0, 90.0, 250.0, 500.0, -0.01, NAN]
                    ),
                    "received_at": make_timestamp(rng),
                }
                for key in range(120)
            ]
        ),
        "processed_marks": add_duplicates(
            [
                {"customer_id": key, "run_id": None, "marked_at": make_timestamp(rng)}
                for key in [*ids[::3], 5]
            ]
        ),
        "registry_changes": add_duplicates(
            [
                {
                    "change_id": key,
                    "change_type": rng.choice(["activate", "update", "update"]),
                    **make_registry_fields(
                        [*versions[:5], "new", "New", "newer", "newest"]
                    ),
                    "changed_at": make_timestamp(rng),
                }
                for key in rng.sample(range(1000), 40)
            ]
        ),
        "run_alerts": [
            {
                "id": key,
                "alert_type": rng.choice(
                    ["ROLLBACK", "ROLLBACK", "rollback", "WARNING"]
                ),
                "message": rng.choice(["", 'a "quoted"\nmessage']),
                "model_version": rng.choice([*versions, None, "stranger"]),
                "severity": rng.choice(["CRITICAL", "critical", None]),
                "created_at": make_timestamp(rng, 90),
            }
            for key in rng.sample(range(1000), 70)
        ],
        "compare_requests": add_duplicates(
            [
                {"comparison_id": key, "received_at": make_timestamp(rng), "body": body}
                for key, (body, _) in enumerate(make_comparison_bodies())
            ]
        ),
        "run_quantiles": [
            {"run_id": key, "score_quantiles": QUANTILES}
            for key in range(2**34, 2**34 + 1100)
        ],
        "orders": make_orders(rng),
    }


def write(folder: Path, **overrides: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. ``overrides`` replaces rows by table name."""
    int32_columns = ("seniorcitizen", "tenure", "is_processed", "is_active")
    node_fields = [
        (name, pa.float64() if name == "threshold" else pa.int32())
        for name in NODE_FIELDS
    ]
    types = {
        **dict.fromkeys(int32_columns, pa.int32()),
        "run_id": pa.int64(),
        "nodes": pa.list_(pa.struct(node_fields)),
    }
    folder.mkdir(exist_ok=True)
    for name, rows in tables().items():
        inferred_schema = pa.Table.from_pylist(rows).schema
        schema = pa.schema(
            [
                (field.name, types.get(field.name, field.type))
                for field in inferred_schema
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(overrides.get(name, rows), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)

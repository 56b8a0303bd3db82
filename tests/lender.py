"""Generate a small lending dataset with skewed, dirty tables. All rows, including malformed text, are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendspark.schema import LOAN_FEATURES, SEGMENT_FEATURES
from lendspark.sources.tables import SCHEMAS

Tables = dict[str, list[dict]]

RANGES = {
    "duration_months": (4, 72),
    "credit_amount": (240, 9_000),
    "installment_rate": (1, 4),
    "residence_since": (1, 4),
    "age": (19, 75),
    "existing_credits": (1, 3),
    "num_dependents": (1, 1),
}
PREFIXES = (
    "CK",
    "CH",
    "PU",
    "SV",
    "EM",
    "PS",
    "OD",
    "PR",
    "IP",
    "HS",
    "JB",
    "TL",
    "FW",
)
CODES = {
    feature: [
        f"{prefix}{number}"
        for number in {"PU": (1, 2, 3, 4, 10), "TL": (1,)}.get(prefix, (1, 2, 3))
    ]
    for feature, prefix in zip(LOAN_FEATURES.categorical, PREFIXES, strict=True)
}
EDGE_CASE_STRINGS = [
    "",
    " PU1",
    "pu2",
    "nan",
    'a,"b"',
    "it's \\ ${env:HOME}",
    "é",
    "e\u0301",
    "Ａ",
    "\U0001f600",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_tables(seed: int = 1) -> Tables:
    rng = random.Random(seed)
    loans = make_loans(rng, 600)
    return {
        "loan_book": loans,
        "loan_lines": _make_loan_lines(rng),
        "applications": _make_applications(rng, loans),
        "outcome_reports": _make_outcome_reports(rng, loans),
        "predictions": _make_predictions(rng, loans),
        "artifact_files": _make_artifact_files(),
        **_make_models(rng),
        "saved_filters": _make_saved_filters(),
        "code_labels": _to_records(
            "code_labels",
            [
                *(
                    ("purpose", code, f"meaning of {code}")
                    for code in ["PU1", "PU10", "", *EDGE_CASE_STRINGS[4:7]]
                ),
                ("purpose", "PU2", ""),
                ("purpose", "PU3", None),
                ("housing", "PU4", "filed under another feature"),
                ("housing", "HS1", "rents"),
                ("age", "30", "not a categorical"),
            ],
        ),
        "feature_titles": _to_records(
            "feature_titles",
            [("age", "Age"), ("purpose", ""), ("HOUSING", "Other case")],
        ),
    }


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def make_features(rng: random.Random, odd_share: float = 0.05) -> dict:
    features = {}
    for feature in LOAN_FEATURES.features:
        if rng.random() < odd_share:
            features[feature] = None
        elif feature in RANGES:
            features[feature] = rng.randint(*RANGES[feature])
        elif feature in ("purpose", "personal_status_sex") and rng.random() < odd_share:
            features[feature] = rng.choice(EDGE_CASE_STRINGS)
        else:
            features[feature] = rng.choice(CODES[feature])
    return features


def make_loans(rng: random.Random, n_loans: int) -> list[dict]:
    """Generate skewed loans: about a third belong to one branch, and about a tenth have all-null features."""
    loans = []
    for i in range(n_loans):
        features = (
            dict.fromkeys(LOAN_FEATURES.features)
            if rng.random() < 0.1
            else make_features(rng)
        )
        if loans and rng.random() < 0.05:
            features = {name: loans[-1][name] for name in LOAN_FEATURES.features} | {
                "age": rng.choice([30, 31])
            }
        opened_at = datetime(
            rng.randint(2021, 2024),
            rng.choice([1, 2, 4, 9, 12]),
            rng.choice([1, 4, 28]),
        )
        loans.append(
            {
                "loan_id": 7 * i - 50,
                "branch_id": rng.choice(
                    [1, 1, 1, 1, 2, 2, 3, 0, -4, None, None, 100 + i // 20]
                ),
                "opened_at": None if rng.random() < 0.05 else opened_at,
                **features,
                "target_raw": (
                    rng.choice([None, 0, 3])
                    if rng.random() < 0.05
                    else _make_target(rng, features)
                ),
            }
        )
    rng.shuffle(loans)
    return loans


def _make_target(rng: random.Random, features: dict) -> int:
    log_odds = (
        -2.5
        + 1.5 * (features["checking_status"] == "CK1")
        + 0.03 * (features["duration_months"] or 30)
    )
    return 2 if rng.random() < 1 / (1 + math.exp(-log_odds)) else 1


def _make_loan_lines(rng: random.Random) -> list[dict]:
    numeric_edge_cases = "24. +.5 2e1 -0 NA N/A nan NULL Na 1e999 inf 24d 0x10 1_0 . e1 ２４ 24\u2028 2\u00a04".split(
        " "
    )
    lines_by_file: dict[str, list[str]] = {
        "big.data": [],
        "clean +1%.data": [],
        "blank.data": ["", " \t\r"],
    }
    for i in range(500):
        features = make_features(rng, odd_share=0)
        fields = [*map(str, features.values()), str(_make_target(rng, features))]
        if i < 100:
            lines_by_file["clean +1%.data"].append(" ".join(fields))
            continue
        match rng.randrange(12):
            case 0:
                fields[1] = numeric_edge_cases[i % len(numeric_edge_cases)]
            case 1:
                fields[20] = rng.choice(["2.0", "+2", "2e0", "two", "NA", "2d"])
            case 2:
                fields = fields[: rng.randrange(21)]
            case 3:
                fields += ["x"] * rng.randrange(3)
            case 4:
                fields[3] = rng.choice(["null", "Null", "PU1\u00a0", "PU\x0c1", "\"'"])
        lines_by_file["big.data"].append(
            rng.choice(["", " "]) + rng.choice([" ", "\t", " \r "]).join(fields) + "\r"
        )
    lines_by_file["big.data"] += lines_by_file["big.data"][:3]
    rows = [
        (name, i, text)
        for name, lines in lines_by_file.items()
        for i, text in enumerate(lines, start=1)
    ]
    return _to_records("loan_lines", rng.sample(rows, len(rows)))


def _make_applications(rng: random.Random, loans: Sequence[dict]) -> list[dict]:
    """Generate skewed applications: about a third share one session, and one submission is heavily duplicated."""
    rows = []
    for i in range(300):
        features = make_features(rng)
        match rng.randrange(10):
            case 0:
                features = dict.fromkeys(features)
            case 1:
                source_loan = rng.choice(loans)
                features = {name: source_loan[name] for name in features}
            case 2:
                features[rng.choice(list(RANGES))] = rng.choice(
                    [math.nan, math.inf, -math.inf, -5, 1e300, 250.5]
                )
            case 3:
                features[rng.choice(["purpose", "housing", "job"])] = rng.choice(
                    ["PU12", "HS1 ", ""]
                )
        submitted_at = datetime(2025, 3, 20) + timedelta(
            days=rng.randrange(25), hours=rng.choice([0, 12])
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(hours=1),
            ]
        )
        rows.append(
            {
                "submission_id": i - 3,
                "session_id": rng.choice([0, rng.randrange(60), rng.randrange(60)]),
                "branch_id": rng.choice([1, 1, 2, None, 100 + i]),
                "submitted_at": submitted_at,
                "received_at": submitted_at + delay,
                **features,
                "officer_note": rng.choice([None, "called\nback"]),
            }
        )
    rows += [*rng.sample(rows, 20), *[rows[5]] * 100]
    return rng.sample(rows, len(rows))


def _make_outcome_reports(rng: random.Random, loans: Sequence[dict]) -> list[dict]:
    rows = []
    for report_id in range(300):
        reported_at = datetime(2025, 1, 1) + timedelta(days=10 * rng.randrange(6))
        loan_id = rng.choice(
            [
                loans[0]["loan_id"],
                *(loan["loan_id"] for loan in rng.sample(loans[:120], 2)),
            ]
        )
        rows.append(
            {
                "report_id": report_id,
                "loan_id": (
                    rng.choice([None, 10**12]) if rng.random() < 0.1 else loan_id
                ),
                "target_raw": rng.choice([1, 1, 2, 2, 9, None]),
                "reported_at": reported_at,
                "received_at": reported_at + timedelta(days=rng.choice([0, 1, 35])),
            }
        )
    rows.append(
        {
            **rows[0],
            "report_id": -1,
            "target_raw": None,
            "received_at": datetime(2025, 9, 1),
        }
    )
    rows += rng.sample(rows, 20)
    return rng.sample(rows, len(rows))


def _make_predictions(rng: random.Random, loans: Sequence[dict]) -> list[dict]:
    rows = []
    for run, size, digits in [
        ("main", 500, 17),
        ("legacy", 400, 2),
        (' a,"b"\n\\ ', 31, 1),
        ("", 11, 3),
        ("#é", 2, 9),
    ]:
        for loan in rng.choices(loans, k=size):
            label = (
                int(loan["target_raw"] == 2)
                if rng.random() < 0.95
                else rng.randrange(2)
            )
            rows.append(
                (
                    run,
                    loan["loan_id"],
                    label,
                    round(rng.betavariate(1 + label, 2), digits),
                )
            )
    ids = [row[1] for row in rows]
    rows += [
        ("clustered", None, label, 0.5 + rng.randrange(60 + 20 * label) * 1e-12)
        for label in [0, 1] * 45
    ]
    rows += [("one_score", loan_id, rng.randrange(2), 0.35) for loan_id in ids[:60]]
    rows += [("one_loan", ids[0], rng.randrange(2), rng.random()) for _ in range(150)]
    rows += [("all_good", loan_id, 0, rng.random()) for loan_id in ids[:7]]
    rows += [("all_bad", loan_id, 1, rng.random()) for loan_id in ids[:3]]
    rows += [("reversed", 10**12, int(i < 5), i / 10) for i in range(11)]
    rows += [
        ("main", None, 1, score)
        for score in (0.0, -0.0, 1.0, 5e-324, 0.29, 0.57, math.nextafter(0.07, 0))
    ]
    for run in ("main", "unusable"):
        rows += [
            (run, ids[0], 1, score) for score in (None, math.nan, math.inf, -0.1, 1.1)
        ]
        rows += [(run, ids[0], label, 0.5) for label in (None, 2, -1)]
    return _to_records("predictions", rng.sample(rows, len(rows)))


def _make_artifact_files() -> list[dict]:
    entry = {"threshold": 0.2, "tn": 3, "fp": 1, "fn": 0, "tp": 2, "accuracy": 5 / 6}
    base_metrics = {
        "n": 6,
        "default_rate": 1 / 3,
        "roc_auc": 0.75,
        "avg_precision": 1,
        "brier": 1.25e-7,
        "best_params": {"model__C": 0.05, "model__l1_ratio": 0},
        "roc_curve": {
            "fpr": [0, 0.5, 0.25],
            "tpr": [0.0, None, 1.0],
            "thresholds": [math.inf, 0.4, math.nan],
        },
        "confusion_at_thresholds": {"0.2": entry, " a.b ": {**entry, "extra": [1]}},
    }
    base_json = json.dumps(base_metrics, indent=2)
    overrides = [
        {
            "roc_auc": math.nan,
            "brier": "Infinity",
            "avg_precision": "0.5",
            "default_rate": True,
        },
        {
            "roc_auc": {"value": 1},
            "brier": [1],
            "best_params": 3,
            "roc_curve": "none",
            "remark": '\n"}',
        },
        {
            "roc_curve": {"fpr": [0.0], "tpr": [0.0, 1.0], "thresholds": [1.0]},
            "confusion_at_thresholds": [],
        },
        {
            "roc_curve": {
                "fpr": ["x", [1]],
                "tpr": [{}, "NaN"],
                "thresholds": ["Infinity", -math.inf],
            }
        },
        {
            "roc_curve": {"fpr": [], "tpr": [], "thresholds": []},
            "best_params": {"model__C": "1"},
        },
        {
            "roc_curve": {"fpr": 1, "tpr": [1]},
            "confusion_at_thresholds": {"": None, "a": 7, "b": [entry], "c": {}},
        },
        {
            "confusion_at_thresholds": {
                "x": {
                    "tn": 1.5,
                    "fp": "3",
                    "fn": 2**63,
                    "tp": False,
                    "accuracy": math.nan,
                }
            }
        },
    ]
    metrics_files = [
        base_json,
        *(json.dumps(base_metrics | override) for override in overrides),
        '{"roc_auc": 0.1, "roc_auc": 0.2, "confusion_at_thresholds": {"k": {"tn": 1}, "j": {}, "k": {"tn": 2}}}',
        *(
            "",
            " ",
            "{}",
            " { }\r\n",
            "null",
            "[]",
            "3",
            '{"a": null}',
            '{"ROC_AUC": 1}',
            "{'roc_auc': 1}",
            '{"a": 1,}',
        ),
        *(
            base_json[:-2],
            base_json + base_json,
            base_json + "]",
            base_json + ",{}",
            f"[{base_json}]",
            base_json + " x",
        ),
    ]
    csv_body = "".join(
        f"term_{i % 23},{(-1) ** i * (i % 7)},{i % 7}\n" for i in range(40)
    )
    coef_files = [
        f"feature,coef,abs_coef\n{csv_body}",
        'abs_coef,note,feature,coef\r\n2,x,"a,""b""",-2\r\n\r\n1e0,"x,y", padded ,+1.\r\n3,,"two\nlines","3"',
        'feature,coef,abs_coef\n,1,1\na,NaN,1\nb,1,n/a\nc,1\nd,1,1,1\ne,1e999,1\nf, 1,1\nsix"inch,.5,.5\nnull,2,2\n',
        '"feature","coef","abs_coef"\né,1,1\nz,1,1\nz,-1,1\n"cut,1',
        *(
            "",
            "feature,coef,abs_coef",
            "feature,coef,abs_coef\r\n\r\n \n",
            "Feature,coef,abs_coef\na,1,1",
        ),
        *(
            "feature,coef\na,1",
            "\nfeature,coef,abs_coef\na,1,1",
            "feature, coef,abs_coef\na,1,1",
        ),
    ]
    runs = ["main", "unusable", *(f"run_{i}" for i in range(len(metrics_files)))]
    return _to_records(
        "artifact_files",
        [
            *((run, "metrics.json", text) for run, text in zip(runs, metrics_files)),
            *(
                (run, "feature_importance.csv", text)
                for run, text in zip(["legacy", *runs], coef_files)
            ),
            ("stray", "Metrics.json", base_json),
        ],
    )


def _make_models(rng: random.Random) -> Tables:
    """Generate two models. The second is sparse and has fractional fill, center and scale values for one-hot terms."""
    terms = []
    for name in ("champion", "a/b: é 50%"):
        is_champion = name == "champion"
        for feature, (low, high) in RANGES.items():
            coef = (
                abs(rng.gauss(0.3, 0.3))
                if feature == "credit_amount"
                else rng.gauss(0, 0.3)
            )
            terms.append(
                (
                    name,
                    feature,
                    "",
                    float(low),
                    (low + high) / 2,
                    1 + (high - low) / 9,
                    coef,
                )
            )
        for feature, codes in CODES.items():
            for i, code in enumerate(
                [*codes[:3], *(EDGE_CASE_STRINGS[::5] if feature == "purpose" else [])]
            ):
                scaling = (float(i == 0), 0.0, 1.0) if is_champion else (0.3, 0.25, 0.5)
                terms.append(
                    (
                        name,
                        feature,
                        code,
                        *scaling,
                        rng.gauss(0, 0.25) * (is_champion or i % 2),
                    )
                )
    models = [("champion", 0.1, 0.0, -1.0), ("a/b: é 50%", 1.0, 1.0, -0.7)]
    return {
        "risk_models": _to_records("risk_models", models),
        "model_terms": _to_records("model_terms", terms),
    }


def _make_saved_filters() -> list[dict]:
    selections = [
        {},
        dict.fromkeys(SEGMENT_FEATURES),
        {"purpose": ["PU2", "PU2", "PU10", ""]},
        {"purpose": ["PU2", "PU2", "PU10", ""]},
        {"housing": [None]},
        {"housing": ["HS2", None], "checking_status": ["CK1", "CK3"]},
        {"purpose": ["PU99"]},
        {"purpose": ["PU1"], "employment_since": [None, "EM1"]},
        *({"purpose": [code], "housing": ["HS1"]} for code in EDGE_CASE_STRINGS),
    ]
    return [
        {
            "filter_id": filter_id,
            **{
                f"{feature}_codes": selection.get(feature, [])
                for feature in SEGMENT_FEATURES
            },
        }
        for filter_id, selection in enumerate(selections)
    ]


def _to_records(table: str, rows: Sequence[tuple]) -> list[dict]:
    columns = [field.split()[0] for field in SCHEMAS[table].split(",")]
    return [dict(zip(columns, row, strict=True)) for row in rows]

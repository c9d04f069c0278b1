"""Small edge-case tables with nulls, ties, boundary values and hot keys.

The invalid values are synthetic.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from loanscope.functions.features import FEATURE_NAMES
from loanscope.settings import DEFAULT_SETTINGS, MODEL_NAMES
from tests.builders import (
    SCORECARD,
    Record,
    make_csv_line,
    make_csv_text,
    make_loan,
    make_outcome,
    score,
    make_submission,
)

EDGE_VALUES = {
    "age": [None, -5, 20, 21, 30, 31, 40, 41, 50, 51, 70, 71],
    "annual_income": [None, -2, -1, 0, 10**9],
    "loan_amount": [None, -1, 0, 10**9],
    "loan_term": [None, -12, 0, 1],
    "credit_score": [None, 299, 300, 579, 580, 669, 670, 739, 740, 799, 800, 850, 851],
    "num_credit_lines": [None, -3, 0],
    "delinq_2yrs": [None, -1, 1, 2],
    "dti_ratio": [None, nan, inf, -inf, -0.0, 0.0, 0.05, 0.43, 0.44, 0.95, 7.5],
    "employment_years": [None, nan, inf, -inf, -1.0, 1.9, 2.0, 39.99, 40.5],
    "home_ownership": [None, "", "own", " OWN", "ＲＥＮＴ", "nan", "🏠", "￮"],
    "loan_purpose": [None, "", 'a "b", c', "x\\", "two\nlines", "cr\r\nlf", "Medical"],
    "num_inquiries": [None, 2, 3, 2**31 - 1],
}

# Timestamps around a boundary shared by a UTC day, a month and an epoch-aligned week (Thursday).
_MONTH_BOUNDARY = datetime(2024, 2, 1, tzinfo=UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)
EDGE_TIMESTAMPS = [
    _MONTH_BOUNDARY - _ONE_MICROSECOND,
    _MONTH_BOUNDARY,
    _MONTH_BOUNDARY + timedelta(hours=13),
    _MONTH_BOUNDARY + timedelta(days=40),
]

_HOT_KEY = 7
_LABELS = [0, 0, 0, 1, 1, 0, 0, 1, 0, 0, None, 2, -1]
_BRANCH_IDS = [1, 1, 1, 2, 3, 99, None]

_CSV_EDGE_VALUES = {
    "age": [
        "",
        '""',
        '"40"',
        "+40",
        "040",
        " 40",
        "40 ",
        "4.0",
        "٤",
        "2147483648",
        "-",
        '4"0',
    ],
    "annual_income": [
        "9223372036854775808",
        "-9223372036854775808",
        '"1,000"',
        "1e3",
        "1_000",
    ],
    "dti_ratio": [
        "",
        "1",
        "1.",
        ".5",
        "-5E-1",
        ".",
        "1e",
        "1e999",
        "NaN",
        "inf",
        "0x1p3",
        "1d",
    ],
    "home_ownership": [
        "",
        '""',
        '""""',
        '"a,b"',
        '"a""b"',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        "a\\",
    ],
    "loan_purpose": [" padded ", '"é,🚗"', "a,b", '"' + 'long "" text, ' * 3000 + '"'],
    "credit_score": ["299"],
    "is_default": ["", "1", "2", "0,", "0\r", "0\n"],
}


def _random_attributes(rng: random.Random) -> Record:
    return {
        "age": rng.randint(21, 69),
        "annual_income": rng.choice([30_000, 50_000, rng.randint(10_000, 200_000)]),
        "loan_amount": rng.choice([5_000, 12_000, 30_000]),
        "credit_score": rng.choice([650, rng.randint(300, 850)]),
        "dti_ratio": rng.randint(5, 95) / 100,
        "home_ownership": rng.choice(["RENT", "OWN", "MORTGAGE"]),
        "loan_purpose": rng.choice(["debt_consolidation", "medical", "other"]),
        "branch_id": rng.choice(_BRANCH_IDS),
    }


def _edge_case_attributes(rng: random.Random) -> list[Record]:
    single_field_cases = [
        {name: value} for name, values in EDGE_VALUES.items() for value in values
    ]
    all_field_cases = [
        {name: rng.choice(values) for name, values in EDGE_VALUES.items()}
        for _ in range(20)
    ]
    return [
        {**_random_attributes(rng), **overrides}
        for overrides in [*single_field_cases, *all_field_cases, *[{}] * 100]
    ]


def _with_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    duplicated = [
        *records,
        *rng.sample(records, 20),
        *[records[-1]] * (len(records) // 2),
    ]
    rng.shuffle(duplicated)
    return duplicated


def _random_application_id(rng: random.Random) -> int:
    return rng.choice([_HOT_KEY, rng.randint(-5, 300), rng.randint(-5, 300)])


def _make_applications(rng: random.Random) -> list[Record]:
    delays = [
        timedelta(0),
        -_ONE_MICROSECOND,
        timedelta(days=1),
        timedelta(days=1) + _ONE_MICROSECOND,
    ]
    records = []
    for submission_id, attributes in enumerate(_edge_case_attributes(rng)):
        submitted_at = rng.choice(EDGE_TIMESTAMPS)
        timestamps = {
            "submitted_at": submitted_at,
            "received_at": submitted_at + rng.choice(delays),
        }
        application_id = _random_application_id(rng)
        records.append(
            make_submission(
                submission_id, application_id=application_id, **timestamps, **attributes
            )
        )
    return _with_duplicates(rng, records)


def _make_outcomes(rng: random.Random) -> list[Record]:
    report_delays = [timedelta(0), timedelta(days=30), timedelta(days=365)]
    records = [
        make_outcome(
            outcome_id,
            _random_application_id(rng),
            reported_at=rng.choice(EDGE_TIMESTAMPS) + rng.choice(report_delays),
            is_default=rng.choice(_LABELS),
        )
        for outcome_id in range(150)
    ]
    return _with_duplicates(rng, records)


def _make_scores(rng: random.Random) -> list[Record]:
    boundary_scores = [
        *DEFAULT_SETTINGS.policy.cutoffs,
        *DEFAULT_SETTINGS.policy.thresholds,
        0.0,
        -0.0,
        1.0,
    ]
    invalid_scores = [None, nan, inf, -1.0, 37.5]
    records = []
    for application_id in range(160):
        label = rng.choice(_LABELS)
        shared_score = rng.choice([*boundary_scores, *invalid_scores])
        if label == 1 and application_id % 2:
            shared_score = 0.7
        scores_by_model = {
            # Three models tie for the best AUC.
            **dict.fromkeys([*MODEL_NAMES[1:], "A twin"], shared_score),
            MODEL_NAMES[0]: rng.random(),
            "random forest ": rng.choice([0.3, 0.3, rng.random()]),
            "it's crowded\\": 0.5 + rng.random() * 1e-12,
            **({"only good": rng.random()} if label == 0 else {"only bad": 0.2}),
            **({"few": rng.random(), "unusable": nan} if application_id < 4 else {}),
        }
        for model_name, y_prob in scores_by_model.items():
            overrides = {
                "branch_id": rng.choice(_BRANCH_IDS),
                "scored_at": rng.choice(EDGE_TIMESTAMPS),
            }
            records.append(
                score(application_id, y_prob, label, model_name=model_name, **overrides)
            )
    return records


def _make_csv_lines(rng: random.Random) -> list[Record]:
    cases = [
        {name: value} for name, values in _CSV_EDGE_VALUES.items() for value in values
    ]
    cases += [{"credit_score": rng.choice([0, 500, 800])} for _ in range(60)]
    texts = [
        make_csv_text(_random_application_id(rng), **overrides) for overrides in cases
    ]
    texts += [
        "",
        " ",
        "1,2,3",
        make_csv_text(""),
        make_csv_text("application_id"),
        "," * 13,
    ]
    texts.append(",".join(f'"{field}"' for field in make_csv_text(11).split(",")))
    file_names = ["a.csv", "A.csv"]
    lines = [
        make_csv_line(
            line_id,
            text,
            file_name=rng.choice(file_names),
            delivered_at=rng.choice(EDGE_TIMESTAMPS),
        )
        for line_id, text in enumerate(texts)
    ]
    return [
        *lines,
        make_csv_line(-1, make_csv_text(12), file_name="header only.csv", line_no=1),
    ]


def _make_scorecard_terms(rng: random.Random) -> list[Record]:
    scorecard_features = [
        *((-2, name) for name in FEATURE_NAMES),
        *(
            (9, name)
            for name in ("credit_score", "Age", "retired", "home_ownership_rent")
        ),
    ]
    terms = [
        {"scorecard_id": scorecard_id, "feature": name, "weight": rng.uniform(-1, 1)}
        | (
            {"center": 650.0, "spread": -90.0}
            if name == "credit_score"
            else {"center": 0.5}
        )
        for scorecard_id, name in scorecard_features
    ]
    duplicate_term = {
        "scorecard_id": 9,
        "feature": "dti_ratio",
        "center": 0.4,
        "spread": 0.0,
        "weight": 1.5,
    }
    return [
        {"term_id": -index, "spread": 1.0 if term["scorecard_id"] == 9 else 5e4, **term}
        for index, term in enumerate([*terms, duplicate_term, duplicate_term])
    ]


def make_edge_case_tables() -> dict[str, list[Record]]:
    rng = random.Random(5)
    timestamps = [*EDGE_TIMESTAMPS, None]
    return {
        "loans": [
            make_loan(
                application_id,
                **attributes,
                is_default=rng.choice(_LABELS),
                applied_at=rng.choice(timestamps),
            )
            for application_id, attributes in enumerate(
                _edge_case_attributes(rng), start=-3
            )
        ],
        "applications": _make_applications(rng),
        "loan_outcomes": _make_outcomes(rng),
        "holdout_scores": _make_scores(rng),
        "loan_csv_lines": _make_csv_lines(rng),
        "scorecards": [
            {**SCORECARD, "scorecard_id": 9, "intercept": -0.3, "threshold": 0.45},
            {**SCORECARD, "scorecard_id": -2},
            {**SCORECARD, "scorecard_id": 3, "scorecard_name": "No terms"},
        ],
        "scorecard_terms": _make_scorecard_terms(rng),
        "branches": [
            {"branch_id": branch_id, "branch_name": "Main", "channel_type": channel}
            for branch_id, channel in enumerate(
                ["office", "online", "unknown"], start=1
            )
        ],
    }


def make_single_class_tables() -> dict[str, list[Record]]:
    return {
        "loans": [make_loan(1, annual_income=2**63 - 1, loan_amount=2**63 - 1)],
        "applications": [make_submission(1)],
        "holdout_scores": [score(1, 0.5, 0)],
        "scorecard_terms": [],
    }

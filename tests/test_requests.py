"""Test strict parsing of JSON requests. The invalid and malformed payloads are synthetic."""

import json

from loanscope import jobs
from loanscope.functions.decisions import DECISION_COLUMNS
from loanscope.sources import requests as parsing
from loanscope.sources.tables import read_table
from loanscope.sources.workspace import Workspace
from tests.builders import (
    APPLICANT,
    BASE_TIMESTAMP,
    make_df,
    read_records,
    write_tables,
)
from tests.comparing import assert_same_rows, expected_table, table_to_rows

VALID_PAYLOAD = json.dumps(APPLICANT)
NESTING_DEPTH = 15_000


def make_payload_with(members: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {members}}}"


def make_nested_json(innermost: str) -> str:
    return '[1, {"a]": ' * NESTING_DEPTH + innermost + "}]" * NESTING_DEPTH


PAYLOADS = {
    "scored": [
        VALID_PAYLOAD,
        f" \n\t{json.dumps(dict(reversed(APPLICANT.items())), indent=2)}\r\n",
        '{"age": "old", ' + VALID_PAYLOAD[1:],
        VALID_PAYLOAD.replace('"age"', '"\\u0061ge"'),
        make_payload_with('"note": {"age": null, "age": []}, "Age": "x"'),
        make_payload_with('"dti_ratio": 1, "employment_years": 2E+1, "age": -0'),
        make_payload_with('"dti_ratio": 1' + "0" * 40),
        make_payload_with('"annual_income": 9223372036854775807, "age": -2147483648'),
        make_payload_with(
            '"loan_purpose": "", "home_ownership": "half a pair \\ud83d"'
        ),
        make_payload_with(f'"note": "{"x" * 100_000}", "count": 1{"0" * 5000}'),
        make_payload_with(
            '"age": null, "age": 5, "note": "a\\"\\n", "ok": true, "age_": 1.5e3'
        ),
        make_payload_with(f'"note": {make_nested_json("null")}'),
    ],
    "invalid": [
        "{}",
        f'{{"applicant": {VALID_PAYLOAD}}}',
        VALID_PAYLOAD.replace('"age"', '"Age"'),
        *(
            make_payload_with(f'"age": {x}')
            for x in ("null", '"38"', "38.0", "1e1", "true", "[38]")
        ),
        *(
            make_payload_with(f'"dti_ratio": {x}')
            for x in ('"0.3"', '"NaN"', "1e999", "1" + "0" * 400)
        ),
        *(make_payload_with(f'"loan_purpose": {x}') for x in ("1", "false", "{}")),
        make_payload_with('"age": 2147483648'),
        make_payload_with('"annual_income": 9223372036854775808'),
        make_payload_with('"credit_score": 851'),
        make_payload_with('"loan_amount": -1'),
        make_payload_with('"loan_term": 0'),
        make_payload_with(f'"age": {make_nested_json("1")}'),
    ],
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "1",
            '"{}"',
            "[]",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            "\ufeff" + VALID_PAYLOAD,
        ),
        *(
            VALID_PAYLOAD + suffix
            for suffix in ("x", "]", VALID_PAYLOAD, "," + VALID_PAYLOAD, "\x00", "\xa0")
        ),
        *(
            make_payload_with(f'"x": {x}')
            for x in ("NaN", "-Infinity", "01", "+1", "[1,]", "1 /**/")
        ),
        *(make_payload_with(f'"x": "{x}"') for x in ("tab\there", "\\q")),
        *(
            make_payload_with(f'"x": {x}')
            for x in (
                make_nested_json("01"),
                make_nested_json("1")[:-1],
                "[" * NESTING_DEPTH,
            )
        ),
        make_payload_with(f'"x": {make_nested_json("1")}') + "{}",
        make_nested_json("1"),
        make_payload_with(""),
        VALID_PAYLOAD.replace('"', "'"),
    ],
}


def make_requests(payloads):
    return [
        {"request_id": n, "received_at": BASE_TIMESTAMP, "payload": payload}
        for n, payload in payloads
    ]


def test_requests_are_deduplicated_and_unscored_payloads_are_stored(spark, tmp_path):
    cases = [
        (status, payload)
        for status, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    requests = make_requests(enumerate(payload for _, payload in cases))
    data_dir = write_tables(tmp_path / "data", scoring_requests=requests * 2)
    responses = sorted(
        jobs.request_scoring(spark, data_dir, tmp_path / "out").collect()
    )
    for response, (status, payload) in zip(responses, cases, strict=True):
        assert response.status == status, payload
        assert all(
            (response[name] is None) == (status != "scored")
            for name in DECISION_COLUMNS
        )
    stored = (
        Workspace(spark, tmp_path / "out")
        .read_table("answers")
        .filter("status != 'scored'")
    )
    unscored = [case for case in cases if case[0] != "scored"]
    assert_same_rows(stored.select("status", "payload").collect(), unscored)


def test_request_scoring_matches_batch_scoring(spark, awkward_dir, tmp_path):
    requests = make_requests(
        (row["submission_id"], json.dumps({name: row[name] for name in APPLICANT}))
        for row in read_records(awkward_dir, "applications")
    )
    model_tables = {
        name: read_records(awkward_dir, name)
        for name in ("scorecards", "scorecard_terms")
    }
    data_dir = write_tables(tmp_path, scoring_requests=requests, **model_tables)
    responses = jobs.request_scoring(spark, data_dir)
    expected = expected_table("applicant_batch_scoring", awkward_dir).drop_columns(
        "application_id"
    )
    assert_same_rows(
        responses.filter("status = 'scored'").drop("status").collect(),
        table_to_rows(expected),
    )


def test_jvm_fast_path_covers_most_payloads_and_matches_python_parser(
    spark, medium_dir, monkeypatch
):
    typical_df = read_table(spark, medium_dir, "scoring_requests")
    assert typical_df.filter(parsing.IS_PLAIN).count() > 0.8 * typical_df.count()
    edge_cases = make_requests(
        enumerate(payload for payloads in PAYLOADS.values() for payload in payloads)
    )
    requests = typical_df.union(make_df(spark, "scoring_requests", edge_cases))
    parsed_with_fast_path = parsing.parse_requests(requests).collect()
    monkeypatch.setattr(parsing, "IS_PLAIN", "false")
    assert parsing.parse_requests(requests).collect() == parsed_with_fast_path


def test_request_scoring_handles_typical_and_empty_input(spark, medium_dir, empty_dir):
    responses = jobs.request_scoring(spark, medium_dir).collect()
    ids = {row["request_id"] for row in read_records(medium_dir, "scoring_requests")}
    assert sorted(response.request_id for response in responses) == sorted(ids)
    assert {response.status for response in responses} == set(PAYLOADS)
    assert jobs.request_scoring(spark, empty_dir).isEmpty()

"""Test that data values are safely escaped as literals when embedded in SQL expressions."""

from math import inf, nan

from loanscope.functions.sql import array, double, text

# Synthetic strings that attempt SQL injection or trigger Spark's variable substitution.
EDGE_CASE_STRINGS = [
    "",
    "it's",
    "\\",
    "\\'",
    "a\nb\x00",
    "\\u0041",
    "%_",
    "🚗",
    "' || 'x",
    "-- /*",
]
EDGE_CASE_STRINGS += [
    "${spark.app.name}",
    "${env:PATH}",
    "\\${env:PATH}",
    "$${env:PATH}",
]


def evaluate_expressions(spark, expressions):
    return spark.range(1).selectExpr(array(expressions)).first()[0]


def test_string_literals_round_trip(spark):
    assert (
        evaluate_expressions(spark, map(text, EDGE_CASE_STRINGS)) == EDGE_CASE_STRINGS
    )


def test_double_literals_round_trip_with_full_precision(spark):
    values = [0.1 + 0.2, -1.5, 5e-324, 1.7976931348623157e308, 1e23, inf, -inf, nan]
    assert repr(evaluate_expressions(spark, map(double, values))) == repr(values)

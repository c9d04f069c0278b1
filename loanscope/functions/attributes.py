"""Loan application attributes and the validation rules a row must pass for modelling."""

from __future__ import annotations

from collections.abc import Mapping

from loanscope.functions.sql import all_of, is_finite, text

ATTRIBUTE_TYPES = {
    "age": "int",
    "annual_income": "bigint",
    "loan_amount": "bigint",
    "loan_term": "int",
    "credit_score": "int",
    "num_credit_lines": "int",
    "delinq_2yrs": "int",
    "dti_ratio": "double",
    "employment_years": "double",
    "home_ownership": "string",
    "loan_purpose": "string",
    "num_inquiries": "int",
}
NUMERIC_ATTRIBUTES = tuple(
    name for name, dtype in ATTRIBUTE_TYPES.items() if dtype != "string"
)
DOUBLE_ATTRIBUTES = tuple(
    name for name, dtype in ATTRIBUTE_TYPES.items() if dtype == "double"
)
AMOUNT_COLUMNS = ("annual_income", "loan_amount")

LABELLED_LOAN_TYPES = {
    "application_id": "bigint",
    **ATTRIBUTE_TYPES,
    "is_default": "int",
}

# Class names, indexed by label.
CLASS_NAMES = ("No Default", "Default")
CLASS_NAME_EXPR = f"IF(is_default = 0, {text(CLASS_NAMES[0])}, {text(CLASS_NAMES[1])})"

# Plausible (min, max) values for the bounded attributes.
VALID_RANGES = {
    "credit_score": (300, 850),
    "dti_ratio": (0.05, 0.95),
    "employment_years": (0, 40),
}

HAS_LABEL = "is_default IS NOT NULL AND is_default IN (0, 1)"
IS_USABLE_SCORE = f"y_prob BETWEEN 0 AND 1 AND {HAS_LABEL}"

# Maps each failure reason to the condition that a valid row satisfies. Range checks evaluate to
# null on null attributes, so those are reported only as missing.
APPLICANT_RULES = {
    "missing": all_of(
        [
            *(f"{name} IS NOT NULL" for name in ATTRIBUTE_TYPES),
            *map(is_finite, DOUBLE_ATTRIBUTES),
        ]
    ),
    "credit_score": "credit_score BETWEEN {} AND {}".format(
        *VALID_RANGES["credit_score"]
    ),
    "negative_amount": all_of(f"{name} >= 0" for name in AMOUNT_COLUMNS),
    "loan_term": "loan_term > 0",
}
LOAN_RULES = {**APPLICANT_RULES, "label": HAS_LABEL}

IS_VALID_APPLICANT = all_of(APPLICANT_RULES.values())
IS_VALID_LOAN = all_of(LOAN_RULES.values())


def failed_rules(rules: Mapping[str, str]) -> str:
    """Return an expression for a row's comma-separated failure reasons, empty if it is valid."""
    reasons = (
        f"IF(NOT ({check}), {text(reason)}, NULL)" for reason, check in rules.items()
    )
    return f"concat_ws(',', {', '.join(reasons)})"

"""Fixed-coefficient default risk model, used as the baseline for trained models."""

from __future__ import annotations

from loanscope.functions.sql import double, flag

# Intercept and (weight, expression) terms of the log-odds.
_INTERCEPT = -4.5
_TERMS = (
    (0.02, "(700D - credit_score) / 100"),
    (1.8, "dti_ratio"),
    (0.5, flag("delinq_2yrs > 0")),
    (0.3, flag("delinq_2yrs > 1")),
    (-0.3, "ln(annual_income / 50000 + 0.1D)"),
    (0.4, "ln(loan_amount / 10000 + 0.1D)"),
    (-0.02, "employment_years"),
    (0.1, flag("home_ownership = 'RENT'")),
    (0.15, "num_inquiries"),
)

BASELINE_LOG_ODDS = " + ".join(
    [double(_INTERCEPT), *(f"{double(weight)} * {term}" for weight, term in _TERMS)]
)

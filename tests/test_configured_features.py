"""Test configurable bins, log transforms, categories and threshold, including after a reload."""

import json
from dataclasses import replace
from math import log

import numpy as np
import pandas as pd
import pytest

from loanscope import jobs
from loanscope.plans.training.configured_run import THREE_TIER_SETTINGS
from loanscope.settings import FeatureSettings
from loanscope.sources.workspace import Workspace
from tests.builders import make_loan, score, write_tables
from tests.comparing import expected_pandas_df, to_pandas
from tests.newton import ExactLogistic


def test_similar_category_levels_get_distinct_columns(spark, tmp_path):
    levels = ["", "OWN", "OWN ", "Own", "own`${env:HOME}", "x" * 2000, "x" * 2001]
    loans = [make_loan(n, home_ownership=level) for n, level in enumerate(levels)]
    long_df = jobs.learned_feature_table(
        spark, write_tables(tmp_path, loans=loans), tmp_path / "out"
    )
    assert sorted(long_df.where("slot > 20").collect()) == [
        (n, 20 + n, f"home_ownership_{levels[n]}", 1.0, 26) for n in range(1, 7)
    ]
    workspace = Workspace(spark, tmp_path / "out")
    feature_list = sorted(workspace.read_table("learned_feature_list").collect())
    stored_columns = workspace.read_table("learned_features").columns
    assert stored_columns == [
        "application_id",
        "is_default",
        *(row.column_name for row in feature_list),
    ]


def test_custom_bin_edges_and_log_transforms_are_applied(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, loans=[make_loan(1, age=26), make_loan(2, age=81, loan_term=36)]
    )
    first, second = sorted(
        jobs.enriched_loans(spark, data_dir, THREE_TIER_SETTINGS).collect()
    )
    assert (first.credit_band, first.age_group, second.age_group) == (
        "Near",
        "Young",
        "nan",
    )
    assert first.log_monthly_payment_est == pytest.approx(log(501))
    features_df = jobs.feature_table_build(
        spark, data_dir, settings=THREE_TIER_SETTINGS
    )
    assert features_df.columns[-2:] == ["age_group_nan", "loan_term_36"]
    assert not {"loan_term", "log_loan_amount"} & set(features_df.columns)


def test_configured_model_matches_exact_logistic_fit(spark, medium_dir, tmp_path):
    result = to_pandas(jobs.configured_model_run(spark, medium_dir, tmp_path))
    loans = expected_pandas_df("valid_loans", medium_dir).merge(
        result[result.source == "loan"], left_on="application_id", right_on="row_id"
    )
    long_df = to_pandas(
        jobs.learned_feature_table(spark, medium_dir, settings=THREE_TIER_SETTINGS)
    )
    wide_df = long_df.pivot(
        index="application_id", columns="slot", values="value"
    ).fillna(0)
    features_df = loans.join(wide_df, on="application_id")
    is_train = loans.split == "train"
    log_odds = ExactLogistic(features_df[is_train], names=wide_df.columns).log_odds(
        features_df
    )
    np.testing.assert_allclose(loans.y_prob, 1 / (1 + np.exp(-log_odds)), atol=0.01)

    assert set(result.feature_count) == {wide_df.shape[1]}
    assert list(result.decision == "REJECT") == list(result.y_prob >= 0.62)
    tiers = pd.cut(
        loans.credit_score, [299, 599, 719, 850], labels=["Weak", "Near", "Prime"]
    )
    assert list(loans.credit_band) == list(tiers)
    assert len(result) - len(loans) == len(
        expected_pandas_df("valid_submissions", medium_dir)
    )
    report = (
        Workspace(spark, tmp_path)
        .read_report("class_report")
        .where("row_name = 'Default'")
    )
    test_defaults = loans[~is_train & (loans.is_default == 1)]
    assert report.first().recall == pytest.approx((test_defaults.y_prob >= 0.62).mean())
    (description_path,) = tmp_path.glob("models/*/*/description.json")
    assert json.loads(description_path.read_text())["settings"]["threshold"] == 0.62


@pytest.mark.parametrize(
    "changes",
    [
        {"age_edges": (20, 40, 30, 50, 70)},
        {"age_labels": ("a", "b")},
        {"categories": ("age",)},
    ],
)
def test_rejects_invalid_feature_settings(changes):
    with pytest.raises(ValueError):
        FeatureSettings(**changes)

"""Every job in one place: call one with a session and the folder of the input tables."""

from loanscope.plans.book.loading import (
    import_csv,
    import_loan_exports,
    loan_csv_load,
    loan_table_store,
)
from loanscope.plans.book.quality import (
    approx_loan_profile,
    data_quality_report,
    domain_clipping,
    loan_preview,
    loan_profile,
    loan_summary,
    loan_validation,
)
from loanscope.plans.book.upkeep import (
    feature_table_refresh,
    loan_book_upsert,
    outcome_label_merge,
)
from loanscope.plans.evaluation.ranking import (
    approx_model_ranking,
    auc_confidence_intervals,
    model_ranking,
    monthly_model_quality,
    precision_recall_points,
    risk_band_outcomes,
    roc_points,
    score_deciles,
    score_quality_report,
    score_recalibration,
    thinned_roc_points,
)
from loanscope.plans.features.preparation import (
    balanced_class_weights,
    scaled_applications,
    scaler_statistics,
    split_balance,
    stratified_folds,
    stratified_split,
    training_set_prepare,
)
from loanscope.plans.features.screening import (
    baseline_default_probability,
    class_distribution,
    class_histograms,
    feature_drift,
    segment_default_rates,
    single_feature_auc,
)
from loanscope.plans.features.tables import (
    category_levels,
    enriched_loans,
    feature_table_build,
    fitted_one_hot,
    learned_feature_table,
)
from loanscope.plans.scoring.audits import (
    decision_outcomes,
    scorecard_backtest,
    scorecard_migration,
    serving_skew_audit,
)
from loanscope.plans.scoring.decisions import (
    aligned_features,
    applicant_batch_scoring,
    rejection_reasons,
    request_scoring,
)
from loanscope.plans.training.configured_run import configured_model_run
from loanscope.plans.training.retraining import (
    out_of_time_validation,
    retrain_and_promote,
)
from loanscope.plans.training.single_models import (
    boosting_scores,
    boosting_stage_curve,
    forest_importances,
    forest_scores,
    logistic_coefficients,
    logistic_scores,
)
from loanscope.plans.training.tree_reasons import tree_rejection_reasons
from loanscope.streaming.decisions import (
    applicant_stream_scoring,
    stream_decision_upsert,
    stream_outcome_matching,
)
from loanscope.streaming.intake import stream_csv_intake
from loanscope.streaming.monitors import (
    stream_daily_approvals,
    stream_feature_shift,
    stream_threshold_monitor,
)

__all__ = [
    "aligned_features",
    "applicant_batch_scoring",
    "applicant_stream_scoring",
    "approx_loan_profile",
    "approx_model_ranking",
    "auc_confidence_intervals",
    "balanced_class_weights",
    "baseline_default_probability",
    "boosting_scores",
    "boosting_stage_curve",
    "category_levels",
    "class_distribution",
    "class_histograms",
    "configured_model_run",
    "data_quality_report",
    "decision_outcomes",
    "domain_clipping",
    "enriched_loans",
    "feature_drift",
    "feature_table_build",
    "feature_table_refresh",
    "fitted_one_hot",
    "forest_importances",
    "forest_scores",
    "import_csv",
    "import_loan_exports",
    "learned_feature_table",
    "loan_book_upsert",
    "loan_csv_load",
    "loan_preview",
    "loan_profile",
    "loan_summary",
    "loan_table_store",
    "loan_validation",
    "logistic_coefficients",
    "logistic_scores",
    "model_ranking",
    "monthly_model_quality",
    "out_of_time_validation",
    "outcome_label_merge",
    "precision_recall_points",
    "rejection_reasons",
    "request_scoring",
    "retrain_and_promote",
    "risk_band_outcomes",
    "roc_points",
    "scaled_applications",
    "scaler_statistics",
    "score_deciles",
    "score_quality_report",
    "score_recalibration",
    "scorecard_backtest",
    "scorecard_migration",
    "segment_default_rates",
    "serving_skew_audit",
    "single_feature_auc",
    "split_balance",
    "stratified_folds",
    "stratified_split",
    "stream_csv_intake",
    "stream_daily_approvals",
    "stream_decision_upsert",
    "stream_feature_shift",
    "stream_outcome_matching",
    "stream_threshold_monitor",
    "thinned_roc_points",
    "training_set_prepare",
    "tree_rejection_reasons",
]

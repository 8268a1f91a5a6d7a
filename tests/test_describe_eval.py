import os

import pytest

from oncocohort.plans import describe_jobs as D
from oncocohort.plans import evaluation_jobs as E
from oncocohort.plans import reference_sql as S
from helpers import assert_same, duck

CASES = [
    (D, "yearly_median_band", S.YEARLY_MEDIAN_BAND),
    (D, "group_median_survival", S.GROUP_MEDIAN_SURVIVAL),
    (D, "yearly_survival_rate", S.YEARLY_SURVIVAL_RATE),
    (D, "period_panel", S.PERIOD_PANEL),
    (D, "box_summary", S.BOX_SUMMARY),
    (D, "survival_quantiles", S.SURVIVAL_QUANTILES),
    (D, "survival_histogram", S.SURVIVAL_HISTOGRAM),
    (D, "survival_density", S.SURVIVAL_DENSITY),
    (D, "median_split", S.MEDIAN_SPLIT),
    (D, "quartile_groups", S.QUARTILE_GROUPS),
    (E, "stratified_split", S.STRATIFIED_SPLIT),
    (E, "stratified_folds", S.STRATIFIED_FOLDS),
    (E, "threshold_predictions", S.THRESHOLD_PREDICTIONS),
    (E, "confusion_matrix", S.CONFUSION_MATRIX),
    (E, "binary_metrics", S.BINARY_METRICS),
    (E, "class_report", S.CLASS_REPORT),
    (E, "roc_curve", S.ROC_CURVE),
    (E, "roc_auc", S.ROC_AUC),
    (E, "pr_curve", S.PR_CURVE),
    (E, "tag_predictions", S.TAG_PREDICTIONS),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, mod, name, sql, folder):
    src = os.path.join(data_root, folder)
    assert_same(getattr(mod, name)(spark, src), duck(src, sql))

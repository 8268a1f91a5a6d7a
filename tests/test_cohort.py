import pytest

from oncocohort.plans import cohort_jobs as J
from oncocohort.plans import reference_sql as S
from helpers import assert_same, duck

CASES = [
    ("cohort_membership", S.COHORT_MEMBERSHIP),
    ("cohort_attrition", S.COHORT_ATTRITION),
    ("recode_demographics", S.RECODE_DEMOGRAPHICS),
    ("recode_tumor", S.RECODE_TUMOR),
    ("recode_stage_codes", S.RECODE_STAGE_CODES),
    ("recode_treatment", S.RECODE_TREATMENT),
    ("duplicate_patients", S.DUPLICATE_PATIENTS),
    ("resubmitted_records", S.RESUBMITTED_RECORDS),
    ("value_profile", S.VALUE_PROFILE),
    ("registry_case_counts", S.REGISTRY_CASE_COUNTS),
    ("batch_reconciliation", S.BATCH_RECONCILIATION),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, sql, folder):
    import os
    src = os.path.join(data_root, folder)
    assert_same(getattr(J, name)(spark, src), duck(src, sql))

"""Reference SQL for the jobs whose results SQL can state exactly.

Each constant answers the same question as the job of the same name, written
independently in DuckDB's dialect over the feed tables (registered as views
under their table names).  The tests compare every job with its SQL.
"""

from __future__ import annotations

from .. import presets as P
from ..sources.tables import TUMOR_RECORDS


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_NOT_NULL = " AND ".join(f"{f.name} IS NOT NULL" for f in TUMOR_RECORDS.fields
                         if f.name not in P.COHORT_NULLABLE)

AGE_SQL = "TRY_CAST(regexp_replace(age_text, '[^0-9]', '', 'g') AS INTEGER)"
MONTHS_SQL = ("CASE WHEN regexp_full_match(survival_months, '[0-9]+') "
              "THEN TRY_CAST(survival_months AS INTEGER) END")

# Cohort rows (every raw column plus age, months, y5), as common table expressions.
COHORT_CTE = f"""
_raw AS (
  SELECT *, {AGE_SQL} AS age, {MONTHS_SQL} AS months FROM tumor_records
),
_s3 AS (
  SELECT * FROM _raw
  WHERE NOT coalesce(other_cause_death IN ({_q(P.OTHER_CAUSE_DEATHS)}), false)
    AND coalesce(NOT (months < 60 AND vital_status = 'Alive'), false)
    AND months >= 1
),
_s4 AS (
  SELECT * FROM _s3
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at, record_id) = 1
),
cohort AS (
  SELECT *, CASE WHEN months >= 60 THEN 1 ELSE 0 END AS y5 FROM _s4
  WHERE age BETWEEN 20 AND 80 AND {_NOT_NULL}
    AND tumor_size_cs NOT IN (888, 999) AND extension_cs <> 999 AND lymph_nodes_cs <> 999
    AND mets_at_dx_cs <> 99 AND surgery_code <> 99
    AND scope_regional_ln IS DISTINCT FROM 'Unknown or not applicable'
)
"""

COHORT_MEMBERSHIP = f"""
WITH {COHORT_CTE}
SELECT patient_id, record_id, diag_year, age, months, y5 FROM cohort
"""

COHORT_ATTRITION = f"""
WITH {COHORT_CTE},
_s5 AS (SELECT * FROM _s4 WHERE age BETWEEN 20 AND 80)
SELECT * FROM (
  SELECT 0 AS step, 'all rows' AS name, (SELECT count(*) FROM tumor_records) AS rows_left
  UNION ALL SELECT 1, 'other cause deaths', (SELECT count(*) FROM _raw
      WHERE NOT coalesce(other_cause_death IN ({_q(P.OTHER_CAUSE_DEATHS)}), false))
  UNION ALL SELECT 2, 'short follow-up', (SELECT count(*) FROM _raw
      WHERE NOT coalesce(other_cause_death IN ({_q(P.OTHER_CAUSE_DEATHS)}), false)
        AND coalesce(NOT (months < 60 AND vital_status = 'Alive'), false))
  UNION ALL SELECT 3, 'months at least 1', (SELECT count(*) FROM _s3)
  UNION ALL SELECT 4, 'first record per patient', (SELECT count(*) FROM _s4)
  UNION ALL SELECT 5, 'age 20 to 80', (SELECT count(*) FROM _s5)
  UNION ALL SELECT 6, 'complete cases', (SELECT count(*) FROM cohort)
)
"""

# Recoded demographic columns (text compared exactly).
DEMOGRAPHICS_REST = f"""
  CASE WHEN race IS NULL THEN NULL WHEN race = 'White' THEN 'W' WHEN race = 'Black' THEN 'B'
       ELSE 'Other' END AS race,
  CASE WHEN sex IS NULL THEN NULL WHEN sex = 'Male' THEN 1 ELSE 0 END AS sex,
  CASE WHEN hispanic IS NULL THEN NULL WHEN hispanic = 'Spanish-Hispanic-Latino' THEN 1 ELSE 0 END
       AS hispanic,
  CASE WHEN marital_status IS NULL THEN NULL
       WHEN marital_status = 'Married (including common law)' THEN 1 ELSE 0 END AS married,
  CASE WHEN income IN ({_q(P.INCOME_LOW)}) THEN 'Low' WHEN income IN ({_q(P.INCOME_HIGH)}) THEN 'High'
       ELSE 'Medium' END AS income,
  CASE WHEN lower(rural_urban) LIKE '%metropolitan%' THEN 1 ELSE 0 END AS rural
"""

TUMOR_REST = f"""
  CASE WHEN sequence_number IN ({_q(P.FIRST_PRIMARY)}) THEN 1 ELSE 0 END AS first_primary,
  replace(split_part(primary_site_label, '-', 1), '.', '_') AS site,
  CASE WHEN suffix(grade, 'Grade IV') THEN 'Grade IV' WHEN suffix(grade, 'Grade III') THEN 'Grade III'
       WHEN suffix(grade, 'Grade II') THEN 'Grade II' WHEN suffix(grade, 'Grade I') THEN 'Grade I'
       ELSE 'Unknown' END AS grade,
  CASE summary_stage {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in P.SUMMARY_STAGE.items())}
       ELSE summary_stage END AS stage,
  CASE {' '.join(f"WHEN starts_with(histologic_behavior, '{k}') THEN '{v}'" for k, v in P.HISTOLOGY)}
       ELSE 'Other' END AS histology
"""

STAGE_CODE_COLUMNS = """
  CAST(CASE WHEN tumor_size_cs IN (888, 999) THEN NULL WHEN tumor_size_cs = 998 THEN 0
       WHEN tumor_size_cs = 990 THEN 10 WHEN tumor_size_cs = 991 THEN 90
       WHEN tumor_size_cs = 992 THEN 190 WHEN tumor_size_cs = 993 THEN 290
       WHEN tumor_size_cs = 994 THEN 390 WHEN tumor_size_cs = 995 THEN 490
       WHEN tumor_size_cs BETWEEN 1 AND 989 THEN 10 * ceil(tumor_size_cs / 10.0)
       ELSE tumor_size_cs END AS DOUBLE) AS size,
  CASE WHEN tumor_size_cs IS NULL THEN NULL WHEN tumor_size_cs = 998 THEN 1 ELSE 0 END AS polyposis,
  CASE WHEN extension_cs = 999 THEN NULL ELSE extension_cs END AS extension,
  CASE WHEN lymph_nodes_cs = 999 THEN NULL ELSE lymph_nodes_cs END AS lymph_nodes,
  CASE WHEN mets_at_dx_cs = 99 THEN NULL ELSE mets_at_dx_cs END AS mets
"""

TREATMENT_COLUMNS = f"""
  CASE WHEN surgery_code IS NULL OR surgery_code = 99 THEN NULL
       WHEN surgery_code = 0 THEN 'No_surgery' WHEN surgery_code = 30 THEN 'Partial_esophagectomy'
       WHEN surgery_code = 40 THEN 'Total_esophagectomy' WHEN surgery_code = 80 THEN 'Esophagectomy'
       WHEN surgery_code = 90 THEN 'Surgery'
       WHEN surgery_code BETWEEN 10 AND 19 THEN 'Local_destruction'
       WHEN surgery_code BETWEEN 20 AND 29 THEN 'Local_excision'
       WHEN surgery_code BETWEEN 50 AND 60 THEN 'Esophagectomy+'
       ELSE CAST(surgery_code AS VARCHAR) END AS surgery,
  CASE WHEN scope_regional_ln = 'None' THEN 0
       WHEN scope_regional_ln = 'Unknown or not applicable' THEN NULL ELSE 1 END AS scope,
  CASE WHEN surg_rad_sequence IN ({_q(P.RAD_BEFORE)}) THEN 'Rad_before'
       WHEN surg_rad_sequence IN ({_q(P.RAD_AFTER)}) THEN 'Rad_after' ELSE 'Other' END AS rad_sequence,
  CASE WHEN radiation IN ({_q(P.NO_RADIATION)}) THEN 0 ELSE 1 END AS radiation,
  CASE WHEN chemotherapy IS NULL THEN NULL WHEN chemotherapy = 'Yes' THEN 1 ELSE 0 END AS chemo
"""

RECODE_DEMOGRAPHICS = f"SELECT record_id, {AGE_SQL} AS age, {DEMOGRAPHICS_REST} FROM tumor_records"
RECODE_TUMOR = f"SELECT record_id, {MONTHS_SQL} AS months, {TUMOR_REST} FROM tumor_records"
RECODE_STAGE_CODES = f"SELECT record_id, {STAGE_CODE_COLUMNS} FROM tumor_records"
RECODE_TREATMENT = f"SELECT record_id, {TREATMENT_COLUMNS} FROM tumor_records"

DUPLICATE_PATIENTS = """
SELECT record_id, patient_id, received_at,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY received_at, record_id) AS INTEGER)
         AS arrival,
       count(*) OVER (PARTITION BY patient_id) AS copies
FROM tumor_records
QUALIFY count(*) OVER (PARTITION BY patient_id) > 1
"""

_CONTENT = ", ".join(f.name for f in TUMOR_RECORDS.fields if f.name not in ("record_id", "received_at", "batch_id"))

RESUBMITTED_RECORDS = f"""
SELECT record_id, patient_id, first_value(record_id) OVER copies AS original_record_id,
       CAST(row_number() OVER copies AS INTEGER) AS copy_number
FROM tumor_records
WINDOW copies AS (PARTITION BY {_CONTENT} ORDER BY received_at, record_id)
QUALIFY row_number() OVER copies > 1
"""

_PROFILED = [f.name for f in TUMOR_RECORDS.fields
             if f.name not in ("record_id", "patient_id", "batch_id", "received_at", "abstractor_note")]

VALUE_PROFILE = "WITH _long AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM tumor_records"
    for c in _PROFILED) + """
)
SELECT column_name, value, count(*) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM tumor_records) AS percent
FROM _long GROUP BY column_name, value
"""

REGISTRY_CASE_COUNTS = f"""
WITH {COHORT_CTE},
_rec AS (SELECT registry_code, count(*) AS n FROM tumor_records GROUP BY registry_code),
_coh AS (SELECT registry_code, count(*) AS n FROM cohort GROUP BY registry_code)
SELECT g.registry_code, g.registry_name, g.region,
       coalesce(_rec.n, 0) AS records, coalesce(_coh.n, 0) AS cohort_patients,
       100000.0 * coalesce(_coh.n, 0) / g.catchment_population AS rate
FROM registries g
LEFT JOIN _rec ON _rec.registry_code = g.registry_code
LEFT JOIN _coh ON _coh.registry_code = g.registry_code
"""

BATCH_RECONCILIATION = """
WITH _r AS (
  SELECT t.batch_id, count(*) AS received,
         count(*) FILTER (WHERE epoch_us(t.received_at) - epoch_us(b.opened_at) > 7 * 86400000000)
           AS late
  FROM tumor_records t LEFT JOIN extract_batches b ON b.batch_id = t.batch_id
  GROUP BY t.batch_id
)
SELECT coalesce(b.batch_id, _r.batch_id) AS batch_id, b.declared_rows AS declared,
       coalesce(_r.received, 0) AS received, coalesce(_r.late, 0) AS late,
       CASE WHEN b.batch_id IS NULL THEN 'unknown_batch'
            WHEN b.declared_rows IS NULL THEN 'undeclared'
            WHEN b.declared_rows = coalesce(_r.received, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM extract_batches b FULL OUTER JOIN _r ON b.batch_id = _r.batch_id
"""


# Cohort rows with every recoded column.
COHORT_REC_CTE = COHORT_CTE + f""",
cohort_rec AS (
  SELECT patient_id, record_id, registry_code, diag_year, age, months, y5, vital_status,
         surgery_code, ajcc_t, ajcc_n, ajcc_m, in_situ_malignant_total, benign_tumors_total,
         {DEMOGRAPHICS_REST}, {TUMOR_REST}, {STAGE_CODE_COLUMNS}, {TREATMENT_COLUMNS}
  FROM cohort
)
"""

YEARLY_MEDIAN_BAND = f"""
WITH {COHORT_CTE}
SELECT diag_year, count(*) AS rows, quantile_cont(months, 0.5) AS median,
       stddev_samp(months) / sqrt(count(*)) AS sem,
       quantile_cont(months, 0.5) - stddev_samp(months) / sqrt(count(*)) AS lower,
       quantile_cont(months, 0.5) + stddev_samp(months) / sqrt(count(*)) AS upper
FROM cohort GROUP BY diag_year
"""

GROUP_MEDIAN_SURVIVAL = f"""
WITH {COHORT_REC_CTE}
SELECT 'age' AS factor, CAST(age AS VARCHAR) AS level, quantile_cont(months, 0.5) AS median,
       count(*) AS rows FROM cohort_rec GROUP BY age
UNION ALL
SELECT 'stage', stage, quantile_cont(months, 0.5), count(*) FROM cohort_rec GROUP BY stage
"""

YEARLY_SURVIVAL_RATE = f"""
WITH {COHORT_CTE}
SELECT diag_year, count(*) AS rows, count(*) FILTER (WHERE y5 = 1) AS survivors,
       100.0 * count(*) FILTER (WHERE y5 = 1) / count(*) AS rate
FROM cohort GROUP BY diag_year
"""

_PANEL_SELECT = """
  SELECT diag_year,
    CAST(quantile_cont(age, 0.5) AS DOUBLE) AS age,
    CAST(quantile_cont(months, 0.5) AS DOUBLE) AS months,
    CAST(quantile_cont(size, 0.5) AS DOUBLE) AS size,
    CAST(quantile_cont(in_situ_malignant_total, 0.5) AS DOUBLE) AS in_situ_malignant_total,
    CAST(quantile_cont(benign_tumors_total, 0.5) AS DOUBLE) AS benign_tumors_total,
""" + ",\n".join(f"    count(*) FILTER (WHERE {c} = 1) / count(*) AS {c}" for c in
                 ("sex", "hispanic", "married", "first_primary", "polyposis", "scope", "radiation",
                  "chemo", "y5")) + """,
    count(*) FILTER (WHERE surgery = 'No_surgery') / count(*) AS no_surgery
  FROM cohort_rec GROUP BY diag_year
"""

PERIOD_PANEL = f"WITH {COHORT_REC_CTE} {_PANEL_SELECT}"

BOX_SUMMARY = f"""
WITH {COHORT_CTE},
_q AS (SELECT diag_year, quantile_cont(months, 0.25) AS q1, quantile_cont(months, 0.5) AS median,
              quantile_cont(months, 0.75) AS q3 FROM cohort GROUP BY diag_year),
_w AS (SELECT c.diag_year, q1, median, q3,
              min(months) FILTER (WHERE months >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
              max(months) FILTER (WHERE months <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
              count(*) AS rows
       FROM cohort c JOIN _q USING (diag_year) GROUP BY c.diag_year, q1, median, q3)
SELECT _w.diag_year, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM cohort c WHERE c.diag_year = _w.diag_year
          AND (c.months < _w.lower_whisker OR c.months > _w.upper_whisker)) AS outliers, rows
FROM _w
"""

SURVIVAL_QUANTILES = f"""
WITH {COHORT_CTE}
SELECT 'months' AS column_name, 0.25 AS p, quantile_cont(months, 0.25) AS value FROM cohort
UNION ALL SELECT 'months', 0.5, quantile_cont(months, 0.5) FROM cohort
UNION ALL SELECT 'months', 0.75, quantile_cont(months, 0.75) FROM cohort
UNION ALL SELECT 'age', 0.25, quantile_cont(age, 0.25) FROM cohort
UNION ALL SELECT 'age', 0.5, quantile_cont(age, 0.5) FROM cohort
UNION ALL SELECT 'age', 0.75, quantile_cont(age, 0.75) FROM cohort
"""

SURVIVAL_HISTOGRAM = f"""
WITH {COHORT_CTE},
_b AS (SELECT CAST(ceil(months / 5.0 - 0.5) AS BIGINT) AS b FROM cohort),
_c AS (SELECT b, count(*) AS n FROM _b GROUP BY b),
_g AS (SELECT unnest(generate_series(min(b), max(b))) AS b FROM _b)
SELECT CAST(_g.b * 5 AS DOUBLE) AS centre, coalesce(_c.n, 0) AS rows,
       coalesce(_c.n, 0) / (5.0 * (SELECT count(*) FROM cohort)) AS density
FROM _g LEFT JOIN _c USING (b)
"""

SURVIVAL_DENSITY = f"""
WITH {COHORT_CTE},
_st AS (SELECT count(*) AS n, stddev_samp(months) AS sd, quantile_cont(months, 0.25) AS q1,
               quantile_cont(months, 0.75) AS q3, min(months) AS lo, max(months) AS hi FROM cohort),
_bw AS (SELECT *, 0.9 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
                              ELSE sd END) * pow(n, -0.2) AS bw FROM _st),
_g AS (SELECT range AS point, (lo - 3 * bw) + range * ((hi + 3 * bw) - (lo - 3 * bw)) / 511.0 AS x
       FROM _bw, range(512)),
_v AS (SELECT months AS xi, count(*) AS c FROM cohort GROUP BY months)
SELECT CAST(point AS INTEGER) AS point, x,
       sum(c * exp(-0.5 * pow((x - xi) / bw, 2))) / (n * bw * sqrt(2 * pi())) AS density
FROM _g, _v, _bw GROUP BY point, x, n, bw
"""

MEDIAN_SPLIT = f"""
WITH {COHORT_REC_CTE},
_m AS (SELECT quantile_cont(age, 0.5) AS ma, quantile_cont(size, 0.5) AS ms FROM cohort_rec)
SELECT patient_id,
       CASE WHEN age <= ma THEN 'Below_Median_Age' ELSE 'Above_Median_Age' END AS age_group,
       CASE WHEN size <= ms THEN 'Below_Median_TumorSize' ELSE 'Above_Median_TumorSize' END
         AS size_group
FROM cohort_rec, _m
"""

QUARTILE_GROUPS = f"""
WITH {COHORT_REC_CTE},
_q AS (SELECT quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.75) AS a3,
              quantile_cont(size, 0.25) AS s1, quantile_cont(size, 0.75) AS s3 FROM cohort_rec)
SELECT patient_id,
       CASE WHEN age <= a1 THEN '<= 25th percentile' WHEN age <= a3 THEN '25th-75th percentile'
            ELSE '> 75th percentile' END AS age_group,
       CASE WHEN size <= s1 THEN '<= 25th percentile' WHEN size <= s3 THEN '25th-75th percentile'
            ELSE '> 75th percentile' END AS size_group
FROM cohort_rec, _q
"""


def _draw(salt: str, key: str) -> str:
    return (f"((('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT + 0.5)"
            f" / 4294967296.0)")


# Stratified 20% test split (seed 42) and five stratified folds, as CTEs over `cohort`.
SPLIT_CTE = COHORT_CTE + f""",
_d AS (SELECT patient_id, y5, age, {_draw('42', 'patient_id')} AS u FROM cohort),
_tot AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM _d),
_k AS (SELECT y5, count(*) AS nc FROM _d GROUP BY y5),
_fl AS (SELECT y5, (t * nc) // n AS fl, (t * nc) % n AS rem, t FROM _k, _tot),
_quota AS (SELECT y5, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, y5)
                                    <= t - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM _fl),
split AS (
  SELECT _d.patient_id, _d.y5, _d.age,
         CASE WHEN row_number() OVER (PARTITION BY _d.y5 ORDER BY u, patient_id) <= quota
              THEN 1 ELSE 0 END AS is_test
  FROM _d JOIN _quota USING (y5)
),
scored AS (
  SELECT patient_id, y5 AS label, (80.0 - age) / 60.0 AS score, is_test,
         CASE WHEN (80.0 - age) / 60.0 > 0.5 THEN 1 ELSE 0 END AS prediction,
         CASE WHEN is_test = 1 THEN 'test' ELSE 'train' END AS split
  FROM split
)
"""

STRATIFIED_SPLIT = f"WITH {SPLIT_CTE} SELECT patient_id, y5, is_test FROM split"

STRATIFIED_FOLDS = f"""
WITH {COHORT_CTE}
SELECT patient_id, y5,
       CAST((row_number() OVER (PARTITION BY y5 ORDER BY {_draw('fold42', 'patient_id')},
             patient_id) - 1) % 5 AS INTEGER) AS fold
FROM cohort
"""

THRESHOLD_PREDICTIONS = f"""
WITH {SPLIT_CTE} SELECT patient_id, label, score, prediction, is_test FROM scored
"""

CONFUSION_MATRIX = f"""
WITH {SPLIT_CTE}
SELECT s.split, g.actual, g.predicted,
       (SELECT count(*) FROM scored x WHERE x.split = s.split AND x.label = g.actual
          AND x.prediction = g.predicted) AS rows
FROM (SELECT DISTINCT split FROM scored) s, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
"""

_COUNTS = """
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
"""


def _d0(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / ({b}) END)"


BINARY_METRICS = f"""
WITH {SPLIT_CTE}, _c AS (SELECT split, {_COUNTS} FROM scored GROUP BY split)
SELECT split, {_d0('tp + tn', 'tp + tn + fp + fn')} AS accuracy, {_d0('tp', 'tp + fp')} AS precision,
       {_d0('tp', 'tp + fn')} AS recall, {_d0('2 * tp', '2 * tp + fp + fn')} AS f1,
       {_d0('CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn',
            'sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn))')} AS mcc
FROM _c
"""

CLASS_REPORT = f"""
WITH {SPLIT_CTE}, _c AS (SELECT {_COUNTS} FROM scored WHERE is_test = 1),
_m AS (SELECT {_d0('tn', 'tn + fn')} AS p0, {_d0('tn', 'tn + fp')} AS r0,
              {_d0('2 * tn', '2 * tn + fn + fp')} AS f0, tn + fp AS s0,
              {_d0('tp', 'tp + fp')} AS p1, {_d0('tp', 'tp + fn')} AS r1,
              {_d0('2 * tp', '2 * tp + fp + fn')} AS f1, tp + fn AS s1,
              tp + fp + tn + fn AS n, {_d0('tp + tn', 'tp + fp + tn + fn')} AS acc FROM _c)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM _m
UNION ALL SELECT '1', p1, r1, f1, s1 FROM _m
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM _m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM _m
UNION ALL SELECT 'weighted avg', {_d0('p0 * s0 + p1 * s1', 'n')}, {_d0('r0 * s0 + r1 * s1', 'n')},
                 {_d0('f0 * s0 + f1 * s1', 'n')}, n FROM _m
"""

_TEST_SCORES = """
_s AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label = 0) AS neg FROM scored WHERE is_test = 1 GROUP BY score),
_totals AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS K FROM _s)
"""

ROC_CURVE = f"""
WITH {SPLIT_CTE}, {_TEST_SCORES},
_c AS (SELECT threshold, row_number() OVER (ORDER BY threshold DESC) AS step,
              sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn
       FROM _s)
SELECT 0 AS step, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(step AS INTEGER), threshold, {_d0('cn', 'N')}, {_d0('cp', 'P')} FROM _c, _totals
"""

ROC_AUC = f"""
WITH {SPLIT_CTE},
_p AS (SELECT split, score FROM scored WHERE label = 1),
_n AS (SELECT split, score FROM scored WHERE label = 0)
SELECT s.split, (SELECT avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5
                                 ELSE 0.0 END)
                 FROM _p a JOIN _n b ON a.split = b.split WHERE a.split = s.split) AS auc
FROM (SELECT DISTINCT split FROM scored) s
"""

PR_CURVE = f"""
WITH {SPLIT_CTE}, {_TEST_SCORES},
_c AS (SELECT threshold, row_number() OVER (ORDER BY threshold) - 1 AS step,
              sum(pos) OVER (ORDER BY threshold DESC) AS cp,
              sum(pos + neg) OVER (ORDER BY threshold DESC) AS ca FROM _s)
SELECT CAST(step AS INTEGER) AS step, threshold, {_d0('cp', 'ca')} AS precision,
       {_d0('cp', 'P')} AS recall FROM _c, _totals
UNION ALL SELECT CAST(K AS INTEGER), CAST(NULL AS DOUBLE), 1.0, 0.0 FROM _totals
"""

TAG_PREDICTIONS = f"""
WITH {SPLIT_CTE}
SELECT patient_id, CASE WHEN prediction = label THEN 'Correct' ELSE 'Incorrect' END AS outcome,
       CASE WHEN prediction = label AND label = 0 THEN 'correct 0'
            WHEN prediction = label AND label = 1 THEN 'correct 1' ELSE 'incorrect' END AS grp
FROM scored WHERE is_test = 1
"""


def erfc_sql(x: str) -> str:
    """The erfcc Chebyshev fit (as in functions.stats) as a SQL expression of ``x``."""
    from ..functions.stats import ERFC_COEFFS
    z = f"abs({x})"
    t = f"(1.0 / (1.0 + 0.5 * {z}))"
    poly = f"{ERFC_COEFFS[-1]}"
    for c in reversed(ERFC_COEFFS[1:-1]):
        poly = f"({c} + {t} * {poly})"
    ans = f"({t} * exp(-{z} * {z} + ({ERFC_COEFFS[0]}) + {t} * {poly}))"
    return f"(CASE WHEN {x} >= 0 THEN {ans} ELSE 2.0 - {ans} END)"


SURVIVAL_CTE = COHORT_REC_CTE + """,
surv AS (
  SELECT patient_id, age, size, stage, months AS duration,
         CASE WHEN vital_status = 'Dead' THEN 1 ELSE 0 END AS event,
         CASE WHEN surgery_code = 0 THEN 1 ELSE 0 END AS no_surgery,
         CASE WHEN stage = 'Dist+LN' THEN 1 ELSE 0 END AS distant,
         CASE WHEN mets = 0 THEN 1 ELSE 0 END AS mets0,
         CASE WHEN ajcc_m = 'M1b' THEN 1 ELSE 0 END AS m1b
  FROM cohort_rec
),
stacked AS (
  SELECT 'no_surgery' AS factor, no_surgery AS level, duration, event FROM surv
  UNION ALL SELECT 'distant', distant, duration, event FROM surv
  UNION ALL SELECT 'mets0', mets0, duration, event FROM surv
  UNION ALL SELECT 'm1b', m1b, duration, event FROM surv
)
"""

RISK_TABLE = f"""
WITH {SURVIVAL_CTE},
_c AS (SELECT no_surgery, duration AS t, count(*) AS n, sum(event) AS e FROM surv GROUP BY ALL)
SELECT CAST(no_surgery AS INTEGER) AS no_surgery, CAST(t AS INTEGER) AS t,
       CAST(sum(n) OVER (PARTITION BY no_surgery ORDER BY t DESC) AS BIGINT) AS at_risk,
       CAST(e AS BIGINT) AS events, CAST(n - e AS BIGINT) AS censored
FROM _c
"""

KAPLAN_MEIER = f"""
WITH {SURVIVAL_CTE},
_c AS (SELECT factor, level, duration AS t, count(*) AS n_t, sum(event) AS d FROM stacked GROUP BY ALL),
_r AS (SELECT *, sum(n_t) OVER (PARTITION BY factor, level ORDER BY t DESC) AS n FROM _c),
_k AS (
  SELECT *,
    sum(CASE WHEN d < n THEN ln(1 - d / n) ELSE 0 END) OVER w AS lg,
    sum(CASE WHEN d < n THEN 0 ELSE 1 END) OVER w AS zero,
    sum(CASE WHEN d < n THEN d / (n * (n - d)) ELSE 0 END) OVER w AS g
  FROM _r WINDOW w AS (PARTITION BY factor, level ORDER BY t)
)
SELECT factor, CAST(level AS INTEGER) AS level, CAST(t AS INTEGER) AS t,
       CAST(n AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events,
       CASE WHEN zero > 0 THEN 0.0 ELSE exp(lg) END AS survival,
       CASE WHEN zero > 0 THEN 0.0 WHEN lg = 0 THEN 1.0
            ELSE pow(exp(lg), exp(1.959964 * sqrt(g) / abs(lg))) END AS lower,
       CASE WHEN zero > 0 THEN 0.0 WHEN lg = 0 THEN 1.0
            ELSE pow(exp(lg), exp(-1.959964 * sqrt(g) / abs(lg))) END AS upper
FROM _k
"""

LOGRANK_TWO_GROUPS = f"""
WITH {SURVIVAL_CTE},
_c AS (SELECT factor, duration AS t, count(*) AS rows, sum(event) AS d,
              count(*) FILTER (WHERE level = 1) AS rows1,
              sum(CASE WHEN level = 1 THEN event ELSE 0 END) AS d1
       FROM stacked GROUP BY ALL),
_r AS (SELECT *, CAST(sum(rows) OVER (PARTITION BY factor ORDER BY t DESC) AS DOUBLE) AS n,
              CAST(sum(rows1) OVER (PARTITION BY factor ORDER BY t DESC) AS DOUBLE) AS n1 FROM _c),
_s AS (SELECT factor, CAST(sum(d1) AS DOUBLE) AS observed, sum(d * n1 / n) AS expected,
              sum(CASE WHEN n > 1 THEN d * (n - d) / (n - 1) * (n1 / n) * (1 - n1 / n) ELSE 0 END) AS v
       FROM _r GROUP BY factor)
SELECT factor, observed, expected, pow(observed - expected, 2) / v AS chi2,
       {erfc_sql('sqrt(pow(observed - expected, 2) / v / 2.0)')} AS p
FROM _s
"""

MANN_WHITNEY = f"""
WITH {SURVIVAL_CTE},
_q AS (SELECT quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.75) AS a3 FROM surv),
_pool AS (
  SELECT factor AS comparison, CASE WHEN level = 0 THEN 1 ELSE 2 END AS grp, duration AS v FROM stacked
  UNION ALL
  SELECT 'age_quartile', CASE WHEN age <= a1 THEN 1 ELSE 2 END, duration FROM surv, _q
  WHERE age <= a1 OR age > a3
),
_c AS (SELECT comparison, v, count(*) FILTER (WHERE grp = 1) AS c1, count(*) AS c FROM _pool GROUP BY ALL),
_m AS (SELECT *, sum(c) OVER (PARTITION BY comparison ORDER BY v) - c + (c + 1) / 2.0 AS mid FROM _c),
_g AS (SELECT comparison, CAST(sum(c1) AS DOUBLE) AS n1, CAST(sum(c) - sum(c1) AS DOUBLE) AS n2,
              sum(c1 * mid) AS r1, sum(CAST(c AS DOUBLE) * c * c - c) AS ties FROM _m GROUP BY comparison),
_z AS (SELECT *, r1 - n1 * (n1 + 1) / 2 AS u,
              sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1)))) AS sigma FROM _g)
SELECT comparison, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, u,
       (abs(u - n1 * n2 / 2) - 0.5) / sigma AS z,
       least(1.0, {erfc_sql('((abs(u - n1 * n2 / 2) - 0.5) / sigma) / sqrt(2.0)')}) AS p
FROM _z
"""

_PANEL_COLUMNS = ("age", "months", "size", "in_situ_malignant_total", "benign_tumors_total", "sex",
                  "hispanic", "married", "first_primary", "polyposis", "scope", "radiation", "chemo",
                  "y5", "no_surgery")

PANEL_CTE = COHORT_REC_CTE + f""",
panel AS ({_PANEL_SELECT}),
panel_long AS (UNPIVOT panel ON {', '.join(_PANEL_COLUMNS)} INTO NAME column_name VALUE x),
panel_z AS (
  SELECT diag_year, column_name,
         CASE WHEN stddev_pop(x) OVER w = 0 THEN 0.0
              ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w END AS z
  FROM panel_long WINDOW w AS (PARTITION BY column_name)
),
rates AS (SELECT diag_year, 100.0 * count(*) FILTER (WHERE y5 = 1) / count(*) AS rate
          FROM cohort GROUP BY diag_year)
"""

SURVIVAL_RATE_TREND = f"""
WITH {PANEL_CTE}
SELECT CASE WHEN count(*) >= 2 AND regr_sxx(rate, diag_year) > 0 THEN regr_slope(rate, diag_year) END
         AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(rate, diag_year) > 0 THEN regr_intercept(rate, diag_year) END
         AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(rate, diag_year) > 0 AND regr_syy(rate, diag_year) > 0
            THEN pow(regr_sxy(rate, diag_year), 2) / (regr_sxx(rate, diag_year) * regr_syy(rate, diag_year))
       END AS r2,
       count(*) AS years
FROM rates
"""

CORRELATION_MATRIX = f"""
WITH {PANEL_CTE}
SELECT a.column_name AS col_a, b.column_name AS col_b,
       CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0
            THEN CASE WHEN a.column_name = b.column_name THEN 1.0 ELSE corr(a.x, b.x) END END AS r
FROM panel_long a JOIN panel_long b ON a.diag_year = b.diag_year
GROUP BY a.column_name, b.column_name
"""

STRONG_CORRELATION_PAIRS = f"""
WITH {PANEL_CTE},
_o AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(_PANEL_COLUMNS))}) v(c, i)),
_r AS (
  SELECT a.column_name AS col_a, b.column_name AS col_b,
         CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS r
  FROM panel_long a JOIN panel_long b ON a.diag_year = b.diag_year
  GROUP BY a.column_name, b.column_name
)
SELECT col_a, col_b, r,
       CASE WHEN r < -0.8 THEN 'below -0.8' WHEN r > 0.8 THEN 'above 0.8'
            WHEN r IS NOT NULL THEN 'between' END AS band
FROM _r JOIN _o oa ON oa.c = col_a JOIN _o ob ON ob.c = col_b WHERE oa.i < ob.i
"""

STANDARDIZE_PANEL = f"WITH {PANEL_CTE} SELECT diag_year, column_name, z FROM panel_z"

VARIANCE_FILTER = f"""
WITH {PANEL_CTE}
SELECT column_name, var_pop(z) AS variance, CASE WHEN var_pop(z) > 0.1 THEN 1 ELSE 0 END AS kept
FROM panel_z GROUP BY column_name
"""

TARGET_CORRELATIONS = f"""
WITH {PANEL_CTE},
_kept AS (SELECT column_name FROM panel_z GROUP BY column_name
          HAVING var_pop(z) > 0.1 AND column_name NOT IN ('y5', 'months'))
SELECT z.column_name, CASE WHEN var_pop(z.z) > 0 AND var_pop(r.rate) > 0 THEN corr(z.z, r.rate) END AS r
FROM panel_z z JOIN _kept USING (column_name) JOIN rates r USING (diag_year)
GROUP BY z.column_name
"""

ORDERED_FOLDS = f"""
WITH {PANEL_CTE},
_i AS (SELECT diag_year, row_number() OVER (ORDER BY diag_year) - 1 AS idx,
              count(*) OVER () // 5 AS q, count(*) OVER () % 5 AS r FROM rates)
SELECT CAST(diag_year AS INTEGER) AS diag_year,
       CAST(CASE WHEN idx < (q + 1) * r THEN idx // (q + 1)
                 ELSE r + (idx - (q + 1) * r) // greatest(q, 1) END AS INTEGER) AS fold
FROM _i
"""

INGEST_TUMOR_RECORDS = """
WITH _v AS (
  SELECT t.batch_id,
    CASE WHEN NOT (t.age_text IS NULL OR regexp_full_match(t.age_text, '[0-9]{2} years')
                   OR t.age_text = '90+ years') THEN 'age_text'
         WHEN NOT (t.survival_months IS NULL OR regexp_full_match(t.survival_months, '[0-9]{4}')
                   OR t.survival_months = 'Unknown') THEN 'survival_months'
         WHEN NOT (t.diag_year IS NULL OR t.diag_year BETWEEN 1973 AND 2025) THEN 'diag_year'
         WHEN g.registry_code IS NULL THEN 'registry_code' END AS reason
  FROM tumor_records t LEFT JOIN (SELECT DISTINCT registry_code FROM registries) g
    ON g.registry_code = t.registry_code
)
SELECT batch_id, count(*) FILTER (WHERE reason IS NULL) AS landed,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
FROM _v GROUP BY batch_id
"""

_LATEST_UPDATES_CTE = """
_u AS (SELECT * FROM followup_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1),
_lv AS (SELECT patient_id, vital_status FROM _u WHERE vital_status IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY reported_at DESC, update_id DESC) = 1),
_lm AS (SELECT patient_id, CAST(survival_months AS INTEGER) AS m FROM _u
        WHERE regexp_full_match(survival_months, '[0-9]{4}')
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY reported_at DESC, update_id DESC) = 1),
_agg AS (SELECT patient_id, max(reported_at) AS last_reported_at, count(DISTINCT update_id) AS updates
         FROM _u GROUP BY patient_id)
"""

APPLY_FOLLOWUP_UPDATES = f"""
WITH {_LATEST_UPDATES_CTE},
_base AS (
  SELECT patient_id, vital_status,
         CASE WHEN regexp_full_match(survival_months, '[0-9]{{4}}') THEN CAST(survival_months AS INTEGER) END AS m
  FROM tumor_records
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY received_at, record_id) = 1
)
SELECT b.patient_id, coalesce(_lv.vital_status, b.vital_status) AS vital_status,
       CAST(coalesce(_lm.m, b.m) AS INTEGER) AS survival_months, _agg.last_reported_at,
       coalesce(_agg.updates, 0) AS updates
FROM _base b LEFT JOIN _lv USING (patient_id) LEFT JOIN _lm USING (patient_id)
LEFT JOIN _agg USING (patient_id)
"""

STREAM_FOLLOWUP_STATUS = f"""
WITH {_LATEST_UPDATES_CTE}
SELECT _agg.patient_id, _lv.vital_status, CAST(_lm.m AS INTEGER) AS survival_months,
       _agg.last_reported_at, _agg.updates
FROM _agg LEFT JOIN _lv USING (patient_id) LEFT JOIN _lm USING (patient_id)
"""

STREAM_RECEIPT_COUNTS = """
SELECT registry_code,
       DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS records, count(DISTINCT patient_id) AS patients
FROM tumor_records GROUP BY ALL
"""

EXPORT_COHORT = f"""
WITH {COHORT_CTE}
SELECT CAST(diag_year AS INTEGER) AS diag_year, count(*) AS rows_written FROM cohort GROUP BY diag_year
"""

"""DuckDB reference queries for the study-A jobs, over views named after the tables."""

from tallyweb.plans.sql_fragments import clamp, null_tok, num, trim_ws

_CLEAN = f"""
SELECT employee_id, Department, ReasonForLeaving, sat AS JobSatisfactionScore, str AS StressLevelScore
FROM (
  SELECT employee_id, Department, {null_tok('ReasonForLeaving')} AS ReasonForLeaving,
         {clamp(num(null_tok('JobSatisfactionScore')))} AS sat,
         {clamp(num(null_tok('StressLevelScore')))} AS str
  FROM attrition_survey
) WHERE ReasonForLeaving IS NOT NULL AND sat IS NOT NULL AND str IS NOT NULL
"""

_RESIGNATIONS = f"""
SELECT employee_id, Department, {trim_ws('ReasonForLeaving')} AS ReasonForLeaving, StressLevelScore, JobSatisfactionScore
FROM ({_CLEAN}) WHERE lower({trim_ws('ReasonForLeaving')}) = 'resignation'
"""

_LABELS = f"""
SELECT *, (CASE WHEN StressLevelScore < 5.0 THEN 'Low Stress' ELSE 'High Stress' END) || ', ' ||
          (CASE WHEN JobSatisfactionScore < 3.0 THEN 'Low Satisfaction' ELSE 'High Satisfaction' END) AS Quadrant
FROM ({_RESIGNATIONS})
"""

ATTRITION_CLEAN_SCORES = f"""
SELECT employee_id, ReasonForLeaving, JobSatisfactionScore, StressLevelScore FROM ({_CLEAN})
"""

ATTRITION_REJECTED_ROWS = f"""
SELECT employee_id, ReasonForLeaving, JobSatisfactionScore, StressLevelScore, reject_reason FROM (
  SELECT *, CASE
    WHEN {null_tok('ReasonForLeaving')} IS NULL THEN 'missing_reason'
    WHEN {null_tok('JobSatisfactionScore')} IS NULL THEN 'missing_satisfaction'
    WHEN {num(null_tok('JobSatisfactionScore'))} IS NULL THEN 'invalid_satisfaction'
    WHEN {null_tok('StressLevelScore')} IS NULL THEN 'missing_stress'
    WHEN {num(null_tok('StressLevelScore'))} IS NULL THEN 'invalid_stress'
  END AS reject_reason FROM attrition_survey
) WHERE reject_reason IS NOT NULL
"""

ATTRITION_SUMMARY_BY_REASON = f"""
SELECT ReasonForLeaving, avg(StressLevelScore) AS avg_stress, avg(JobSatisfactionScore) AS avg_satisfaction,
       count(*) AS count
FROM ({_CLEAN}) GROUP BY ReasonForLeaving
"""

RESIGNATION_ROWS = f"""
SELECT employee_id, ReasonForLeaving, StressLevelScore, JobSatisfactionScore FROM ({_RESIGNATIONS})
"""

RESIGNATION_QUADRANT_LABELS = f"""
SELECT employee_id, StressLevelScore, JobSatisfactionScore, Quadrant FROM ({_LABELS})
"""

RESIGNATION_QUADRANT_SHARES = f"""
SELECT Quadrant, count(*) AS Count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS Percentage
FROM ({_LABELS}) GROUP BY Quadrant
"""

QUADRANT_SHARES_BY_DEPARTMENT = f"""
SELECT Department, Quadrant, count(*) AS Count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY Department), 1) AS Percentage
FROM ({_LABELS}) GROUP BY Department, Quadrant
"""

_FIT = """
count(*) AS n,
CASE WHEN count(*) >= 2 AND min(StressLevelScore) < max(StressLevelScore)
     THEN regr_slope(JobSatisfactionScore, StressLevelScore) END AS slope,
CASE WHEN count(*) >= 2 AND min(StressLevelScore) < max(StressLevelScore)
     THEN regr_intercept(JobSatisfactionScore, StressLevelScore) END AS intercept
"""

RESIGNATION_TREND_FIT = f"""
SELECT {_FIT}, min(StressLevelScore) AS x_min, max(StressLevelScore) AS x_max FROM ({_RESIGNATIONS})
"""

RESIGNATION_TREND_POINTS = f"""
SELECT CAST(i AS INTEGER) AS i, x_min + i * (x_max - x_min) / 99.0 AS x,
       intercept + slope * (x_min + i * (x_max - x_min) / 99.0) AS y
FROM ({RESIGNATION_TREND_FIT}), range(0, 100) AS t(i)
WHERE slope IS NOT NULL
"""

TREND_FIT_BY_DEPARTMENT = f"""
SELECT Department, {_FIT} FROM ({_RESIGNATIONS}) GROUP BY Department
"""

REASON_LABEL_VARIANTS = f"""
SELECT lower({trim_ws('ReasonForLeaving')}) AS normalized_reason, ReasonForLeaving AS raw_value, count(*) AS n,
       count(*) OVER (PARTITION BY lower({trim_ws('ReasonForLeaving')})) AS n_variants
FROM ({_CLEAN}) GROUP BY ReasonForLeaving
"""

DEPARTMENT_LABEL_VARIANTS = f"""
SELECT lower({trim_ws('raw_value')}) AS normalized_department, raw_value, count(*) AS n,
       count(*) OVER (PARTITION BY lower({trim_ws('raw_value')})) AS n_variants
FROM (SELECT {null_tok('Department')} AS raw_value FROM attrition_survey) WHERE raw_value IS NOT NULL GROUP BY raw_value
"""

EXIT_REASON_MONTHLY_TREND = f"""
WITH cells AS (
  SELECT date_trunc('month', exit_recorded_at)::DATE AS exit_month,
         (CASE WHEN str < 5.0 THEN 'Low Stress' ELSE 'High Stress' END) || ', ' ||
         (CASE WHEN sat < 3.0 THEN 'Low Satisfaction' ELSE 'High Satisfaction' END) AS Quadrant, count(*) AS Count
  FROM (SELECT exit_recorded_at, {null_tok('ReasonForLeaving')} AS reason,
               {clamp(num(null_tok('JobSatisfactionScore')))} AS sat, {clamp(num(null_tok('StressLevelScore')))} AS str
        FROM attrition_survey)
  WHERE lower({trim_ws('reason')}) = 'resignation' AND sat IS NOT NULL AND str IS NOT NULL GROUP BY ALL)
SELECT exit_month, Quadrant, (sum(Count) OVER (PARTITION BY exit_month))::BIGINT AS resignations, Count,
       round_even(100.0 * Count / sum(Count) OVER (PARTITION BY exit_month), 1) AS Percentage
FROM cells
"""

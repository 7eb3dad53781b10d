"""DuckDB SQL reference implementations of the evaluation queries."""

_PREDICTIONS = """
predictions AS (
    SELECT *, if(NOT isnan(probability), probability, prediction) AS score
    FROM holdout_scores
    WHERE true_label IN (0, 1) AND prediction IN (0, 1)
)
"""

# DeLong placement values, derived from each row's midrank overall and within its own class.
_PLACEMENTS = """
placed AS (
    SELECT *,
           (rank() OVER whole + count(*) OVER whole - rank() OVER own - count(*) OVER own) / 2
           / nullif(count(*) OVER (PARTITION BY {keys})
                    - count(*) OVER (PARTITION BY {keys}, true_label), 0) AS share_below
    FROM predictions
    WINDOW whole AS (PARTITION BY {keys} ORDER BY score),
           own AS (PARTITION BY {keys}, true_label ORDER BY score)
)
"""

_CLASS_SIZES = """
    count(*) FILTER (true_label = 1) AS positives, count(*) FILTER (true_label = 0) AS negatives
"""

HOLDOUT_METRICS = f"""
WITH {_PREDICTIONS}
SELECT run_id, count(*) AS examples,
       count(*) FILTER (true_label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (true_label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (true_label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (true_label = 0 AND prediction = 0) AS tn,
       (tp + tn) / examples AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM predictions
GROUP BY run_id
"""

HOLDOUT_CLASS_REPORT = f"""
WITH {_PREDICTIONS},
views AS (
    SELECT *, unnest([0, 1]) AS class, unnest(['On-Time', 'Delayed']) AS report_row FROM predictions
),
classes AS (
    SELECT run_id, report_row,
           coalesce(avg((true_label = class)::INT) FILTER (prediction = class), 0) AS p,
           coalesce(avg((prediction = class)::INT) FILTER (true_label = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (true_label = class) AS n
    FROM views
    GROUP BY run_id, report_row
)
SELECT run_id, report_row, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT
FROM classes
GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, avg((true_label = prediction)::INT), count(*)
FROM predictions
GROUP BY run_id
"""

HOLDOUT_ROC_AUC = f"""
WITH {_PREDICTIONS}, {_PLACEMENTS.format(keys="run_id")}
SELECT run_id, {_CLASS_SIZES}, avg(share_below) FILTER (true_label = 1) AS roc_auc
FROM placed
GROUP BY run_id
"""

METRICS_BY_AIRLINE = f"""
WITH {_PREDICTIONS}, {_PLACEMENTS.format(keys="run_id, airline")}
SELECT run_id, airline, count(*) AS examples, count(*) FILTER (true_label = 1) AS positives,
       avg((true_label = prediction)::INT) AS accuracy,
       coalesce(avg(true_label) FILTER (prediction = 1), 0) AS precision,
       coalesce(avg(prediction) FILTER (true_label = 1), 0) AS recall,
       avg(share_below) FILTER (true_label = 1) AS roc_auc
FROM placed
GROUP BY run_id, airline
"""

ROC_AUC_UNCERTAINTY = f"""
WITH {_PREDICTIONS}, {_PLACEMENTS.format(keys="run_id")}
SELECT run_id, {_CLASS_SIZES}, avg(share_below) FILTER (true_label = 1) AS roc_auc,
       sqrt(var_samp(share_below) FILTER (true_label = 1) / positives
            + var_samp(share_below) FILTER (true_label = 0) / negatives) AS std_error,
       greatest(roc_auc - 1.96 * std_error, 0) AS lower_bound,
       least(roc_auc + 1.96 * std_error, 1) AS upper_bound
FROM placed
GROUP BY run_id
HAVING positives >= 10 AND negatives >= 10
"""

THRESHOLD_CURVE = f"""
WITH {_PREDICTIONS},
points AS (
    SELECT DISTINCT run_id, score AS threshold,
           (sum(true_label) OVER above)::BIGINT AS tp,
           (sum(1 - true_label) OVER above)::BIGINT AS fp,
           sum(true_label) OVER (PARTITION BY run_id) AS positives,
           sum(1 - true_label) OVER (PARTITION BY run_id) AS negatives
    FROM predictions
    WINDOW above AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, threshold, tp, fp, coalesce(tp / nullif(positives, 0), 0) AS recall,
       coalesce(fp / nullif(negatives, 0), 0) AS false_positive_rate, tp / (tp + fp) AS precision,
       2 * tp / (tp + fp + positives) AS f1,
       row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM points
"""

RUN_DISAGREEMENT = f"""
WITH {_PREDICTIONS},
votes AS (SELECT *, prediction = true_label AS is_right FROM predictions)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_examples,
       count(*) FILTER (a.prediction <> b.prediction) AS disagreements,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS chi_square
FROM votes AS a JOIN votes AS b ON a.example_id = b.example_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""

CALIBRATION_BINS = """
WITH bins AS (
    SELECT run_id, least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS examples,
           avg(probability) AS mean_probability, avg(true_label) AS delayed_share,
           avg(pow(probability - true_label, 2)) AS brier_score
    FROM holdout_scores
    WHERE true_label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    GROUP BY run_id, bin_no
)
SELECT *, sum(abs(mean_probability - delayed_share) * examples) OVER run / sum(examples) OVER run
              AS run_calibration_error
FROM bins
WINDOW run AS (PARTITION BY run_id)
"""

VERDICT_OUTCOMES = """
SELECT run_id,
       CASE WHEN prediction = 0 THEN 'ON-TIME LIKELY'
            WHEN probability > 0.75 THEN 'HIGH RISK OF DELAY'
            ELSE 'MODERATE DELAY RISK' END AS verdict,
       CASE WHEN probability < 0.4 THEN 'low' WHEN probability < 0.6 THEN 'medium'
            ELSE 'high' END AS risk_band,
       count(*) AS examples, avg(probability) AS mean_probability, avg(true_label) AS delayed_share
FROM holdout_scores
WHERE true_label IN (0, 1) AND prediction IN (0, 1)
      AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
GROUP BY run_id, verdict, risk_band
"""

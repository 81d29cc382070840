"""DuckDB SQL equivalents of the queries in ``records``."""

from glyphmill.plans.inputs_sql import (
    CURRENT_LABELS,
    DECODED_PREDICTIONS,
    PREDICTIONS_WITH_LOSS,
)

PREDICTED_CLASSES = (
    f"SELECT run_id, image_id, predicted, confidence FROM {DECODED_PREDICTIONS}"
)

MATCHED_PREDICTIONS = f"""
SELECT run_id, image_id, label, predicted, predicted IS NOT DISTINCT FROM label AS correct
FROM {DECODED_PREDICTIONS} JOIN {CURRENT_LABELS} USING (image_id)
"""

RUN_ACCURACY = f"""
SELECT run_id, model_tag, count(image_id) AS n_predictions, count(label) AS n,
    count(*) FILTER (predicted = label) AS n_correct, 100 * n_correct / nullif(n, 0) AS accuracy_pct
FROM {DECODED_PREDICTIONS} LEFT JOIN {CURRENT_LABELS} USING (image_id) FULL JOIN scoring_runs USING (run_id)
GROUP BY 1, 2
"""

RUN_LOSS = f"""
SELECT run_id, count(m.loss) AS n, count(*) - count(m.loss) AS n_skipped, avg(m.loss) AS loss
FROM (SELECT DISTINCT run_id, image_id FROM past_predictions)
LEFT JOIN {PREDICTIONS_WITH_LOSS} m USING (run_id, image_id)
GROUP BY run_id
"""

TOP_K_HITS = f"""
SELECT run_id, k, count(*) AS n, count(*) FILTER (place <= k) AS n_hit, 100 * n_hit / n AS accuracy_pct
FROM (
    SELECT run_id, place, unnest([1, 2, 3]) AS k FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, image_id ORDER BY score DESC, class_no) AS place
        FROM (SELECT *, unnest(range(10)) AS class_no, unnest(prediction) AS score FROM {PREDICTIONS_WITH_LOSS})
    ) WHERE class_no = label
) GROUP BY 1, 2
"""

PRECISION_AND_RECALL = f"""
SELECT model_tag, class_no::INT AS class_no, count(*) FILTER (label = class_no) AS n_label,
    count(*) FILTER (predicted = class_no) AS n_predicted, count(*) FILTER (label = class_no AND correct) AS n_correct,
    100 * n_correct / nullif(n_predicted, 0) AS precision_pct, 100 * n_correct / nullif(n_label, 0) AS recall_pct,
    200 * n_correct / nullif(n_label + n_predicted, 0) AS f1_pct
FROM (SELECT *, unnest(range(10)) AS class_no FROM ({MATCHED_PREDICTIONS}) LEFT JOIN scoring_runs USING (run_id))
GROUP BY 1, 2
"""

CALIBRATION_BINS = f"""
SELECT model_tag, least(floor(10 * confidence::DOUBLE), 9)::INT AS bin_no, count(*) AS n,
    avg(confidence::DOUBLE) AS mean_confidence, count(*) FILTER (predicted = label) / count(*) AS accuracy
FROM {PREDICTIONS_WITH_LOSS} GROUP BY 1, 2
"""

# ROC AUC via the rank-sum (Mann-Whitney U) formula, with tied scores assigned their mean rank.
ROC_AREAS = f"""
SELECT model_tag, class_no::INT AS class_no, count(*) FILTER (label = class_no) AS n_positive,
    count(*) FILTER (label <> class_no) AS n_negative,
    (sum(mean_rank) FILTER (label = class_no) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_tag, class_no ORDER BY score)
        + (count(*) OVER (PARTITION BY model_tag, class_no, score) - 1) / 2 AS mean_rank
    FROM (SELECT *, unnest(range(10)) AS class_no, unnest(prediction) AS score FROM {PREDICTIONS_WITH_LOSS})
) GROUP BY 1, 2
"""

ACCEPTANCE_THRESHOLDS = f"""
SELECT model_tag, count(*) AS n, min(confidence) FILTER (100 * hits >= 99 * accepted) AS threshold,
    coalesce(arg_min(accepted, confidence) FILTER (100 * hits >= 99 * accepted), 0) AS n_accepted,
    coalesce(arg_min(hits, confidence) FILTER (100 * hits >= 99 * accepted), 0) AS n_correct
FROM (
    SELECT model_tag, confidence, count(*) OVER downwards AS accepted,
        count(*) FILTER (predicted = label) OVER downwards AS hits
    FROM {PREDICTIONS_WITH_LOSS} WINDOW downwards AS (PARTITION BY model_tag ORDER BY confidence DESC)
) GROUP BY model_tag
"""

PREDICTION_CHANGES = f"""
SELECT run_id, count(*) AS n, count(earlier) AS n_compared, count(*) FILTER (predicted <> earlier) AS n_changed,
    count(*) FILTER (predicted = label AND earlier <> label) AS n_repaired,
    count(*) FILTER (predicted <> label AND earlier = label) AS n_broken
FROM (
    SELECT *, lag(predicted) OVER (PARTITION BY image_id ORDER BY scored_at, run_id) AS earlier
    FROM {DECODED_PREDICTIONS} WHERE predicted IS NOT NULL
) LEFT JOIN {CURRENT_LABELS} USING (image_id)
GROUP BY run_id
"""

REPORT_METRICS = """
    sum(r.n)::BIGINT AS n,
    sum(loss_sum) FILTER (isfinite(loss_sum)) / nullif(sum(r.n) FILTER (isfinite(loss_sum)), 0) AS loss,
    count(*) - count(*) FILTER (isfinite(loss_sum)) AS n_bad_loss,
    sum(n_correct) / nullif(sum(r.n), 0) AS accuracy
"""

EPOCH_HISTORY = f"""
SELECT training_id, epoch, attempt, count(DISTINCT step) AS n_steps, {REPORT_METRICS}
FROM (SELECT DISTINCT * FROM step_reports QUALIFY attempt = max(attempt) OVER (PARTITION BY training_id, epoch)) r
GROUP BY 1, 2, 3
"""

TRAINING_THROUGHPUT = """
WITH reports AS (
    SELECT *, max(sent) OVER (PARTITION BY training_id, attempt, epoch, step) AS ended
    FROM (SELECT DISTINCT training_id, attempt, epoch, step, worker, n, epoch_us(reported_at) AS sent FROM step_reports)
), steps AS (
    SELECT training_id, attempt, sum(n) AS n,
        ended - lag(ended) OVER (PARTITION BY training_id, attempt ORDER BY epoch, step) AS duration
    FROM reports GROUP BY training_id, attempt, epoch, step, ended
), speeds AS (
    SELECT training_id, attempt, count(*) AS n_steps, coalesce(sum(duration), 0) / 1e6 AS seconds,
        sum(n) FILTER (duration IS NOT NULL) AS n_timed, median(duration) / 1e6 AS median_step_seconds
    FROM steps GROUP BY ALL
), workers AS (
    SELECT training_id, attempt, count(*)::INT AS n_workers, sum(waited) / 1e6 AS wait_seconds,
        first(worker ORDER BY n_last DESC, worker) AS slowest_worker
    FROM (
        SELECT training_id, attempt, worker, count_if(sent = ended) AS n_last, sum(ended - sent) AS waited
        FROM reports GROUP BY ALL
    ) GROUP BY ALL
)
SELECT training_id, attempt, n_workers, n_steps, seconds, if(seconds > 0, n_timed / seconds, NULL) AS images_per_second,
    median_step_seconds, wait_seconds, slowest_worker
FROM speeds JOIN workers USING (training_id, attempt)
"""

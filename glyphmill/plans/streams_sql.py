"""DuckDB SQL equivalents of the ``streams`` output tables after all input has been processed."""

from glyphmill.plans.records_sql import REPORT_METRICS, RUN_ACCURACY

DRAINED_RUN_ACCURACY = f"""
SELECT run_id, n, n_predictions - n AS n_waiting, n_correct, accuracy_pct FROM ({RUN_ACCURACY}) WHERE n_predictions > 0
"""

TRAINING_PROGRESS = f"""
SELECT training_id, attempt, epoch, max(step) AS last_step, {REPORT_METRICS}
FROM (
    SELECT DISTINCT * FROM step_reports
    QUALIFY rank() OVER (PARTITION BY training_id ORDER BY attempt DESC, epoch DESC) = 1
) r
GROUP BY 1, 2, 3
"""

"""DuckDB SQL equivalents of selected ``scoring`` queries."""

from glyphmill.plans.inputs_sql import CURRENT_LABELS, weight_rows_subquery

VECTOR_PROBABILITIES = f"""
WITH pixel AS (
    SELECT vec_id, unnest(range(64)) AS p, unnest(embedding)::DOUBLE AS x FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), convolved AS (
    SELECT vec_id, r, c, bias.i AS f, greatest(sum(x * kernel.w) + any_value(bias.w), 0) AS x
    FROM (
        SELECT *, unnest(range(6)) AS c FROM (SELECT *, unnest(range(6)) AS r FROM {weight_rows_subquery("vectors_small", 0)})
    ) kernel
    JOIN pixel ON p = (r + kernel.i // 12) * 8 + c + kernel.i // 4 % 3
    JOIN {weight_rows_subquery("vectors_small", 1)} bias ON kernel.i % 4 = bias.i
    GROUP BY 1, 2, 3, 4
), pooled AS (
    SELECT vec_id, (r // 2 * 3 + c // 2) * 4 + f AS j, max(x) AS x FROM convolved GROUP BY 1, 2
), hidden AS (
    SELECT vec_id, bias.i AS j, greatest(sum(x * kernel.w) + any_value(bias.w), 0) AS x
    FROM pooled JOIN {weight_rows_subquery("vectors_small", 2)} kernel ON kernel.i // 16 = pooled.j
    JOIN {weight_rows_subquery("vectors_small", 3)} bias ON kernel.i % 16 = bias.i
    GROUP BY 1, 2
), logit AS (
    SELECT vec_id, bias.i AS class_no, sum(x * kernel.w) + any_value(bias.w) AS x
    FROM hidden JOIN {weight_rows_subquery("vectors_small", 4)} kernel ON kernel.i // 10 = hidden.j
    JOIN {weight_rows_subquery("vectors_small", 5)} bias ON kernel.i % 10 = bias.i
    GROUP BY 1, 2
)
SELECT vec_id, class_no::INT AS class_no, power / sum(power) OVER (PARTITION BY vec_id) AS probability
FROM (SELECT vec_id, unnest(range(10)) AS class_no FROM embeddings)
LEFT JOIN (SELECT *, exp(x - max(x) OVER (PARTITION BY vec_id)) AS power FROM logit) USING (vec_id, class_no)
"""

LATEST_PREDICTIONS = f"""
SELECT image_id, label, prediction FROM past_predictions LEFT JOIN {CURRENT_LABELS} USING (image_id)
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, run_id DESC) = 1
"""

STORED_PREDICTIONS = (
    "SELECT DISTINCT run_id, image_id, prediction FROM past_predictions"
)

"""DuckDB SQL equivalent of ``evaluation.vector_accuracy``."""

from glyphmill.plans.scoring_sql import VECTOR_PROBABILITIES

VECTOR_ACCURACY = f"""
SELECT count(*) AS n, count(*) FILTER (class_no = label) AS n_correct, 100 * n_correct / nullif(n, 0) AS accuracy_pct
FROM embeddings LEFT JOIN (
    SELECT * FROM ({VECTOR_PROBABILITIES}) WHERE probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY probability DESC, class_no) = 1
) USING (vec_id)
WHERE label BETWEEN 0 AND 9
"""

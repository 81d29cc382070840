"""DuckDB subqueries shared by the other ``_sql`` modules. Each table must be registered as a view of the same name."""

CURRENT_LABELS = """(
    SELECT image_id, label FROM raw_labels WHERE label BETWEEN 0 AND 9
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY labelled_at DESC, label DESC) = 1
)"""

VALIDATED_IMAGES = """(
    SELECT *, CASE
        WHEN pixels IS NULL THEN 'missing'
        WHEN len(pixels) <> 28 THEN 'row_count'
        WHEN len(list_filter(pixels, lambda line: len(line) = 28)) <> 28 THEN 'row_length'
        WHEN list_count(flatten(pixels)) <> 784 THEN 'null_pixel'
    END AS fault
    FROM raw_images QUALIFY row_number() OVER (PARTITION BY image_id) = 1
)"""

VALID_IMAGES = f"(SELECT * FROM {VALIDATED_IMAGES} WHERE fault IS NULL)"

IS_USABLE = "(len(data) = 784 AND len(list_filter(data, lambda x: isfinite(x))) = 784)"

RANKED_TRAINING_EXAMPLES = f"""(
    SELECT *, row_number() OVER (ORDER BY image_id) - 1 AS r
    FROM examples WHERE split = 'train' AND label BETWEEN 0 AND 9 AND {IS_USABLE}
)"""

DECODED_PREDICTIONS = """(
    SELECT *, (CASE WHEN confidence IS NOT NULL THEN list_position(prediction, confidence) - 1 END)::INT AS predicted
    FROM (
        SELECT *,
            CASE WHEN len(list_filter(prediction, lambda p: NOT isnan(p))) = len(prediction)
                THEN list_max(prediction) END AS confidence,
            len(prediction) = 10 AND len(list_filter(prediction, lambda p: p BETWEEN 0 AND 1)) = 10 AS measurable
        FROM past_predictions QUALIFY row_number() OVER (PARTITION BY run_id, image_id) = 1
    )
)"""

PREDICTIONS_WITH_LOSS = f"""(
    SELECT *, -ln(greatest(prediction[label + 1]::DOUBLE, 1e-7)) AS loss
    FROM {DECODED_PREDICTIONS} JOIN {CURRENT_LABELS} USING (image_id) LEFT JOIN scoring_runs USING (run_id)
    WHERE measurable
)"""


def tensor_subquery(model: str, tensor_no: int) -> str:
    """Build a subquery that returns a stored tensor as a flat list of doubles."""
    return f"(SELECT weights::DOUBLE[] FROM model_weights WHERE model_name = '{model}' AND tensor_no = {tensor_no})"


def weight_rows_subquery(model: str, tensor_no: int) -> str:
    """Build a subquery that unnests a stored tensor into rows of row-major index ``i`` and weight ``w``."""
    return f"(SELECT unnest(range(len(t))) AS i, unnest(t) AS w FROM (SELECT {tensor_subquery(model, tensor_no)} AS t))"

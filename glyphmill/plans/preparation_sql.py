"""DuckDB SQL equivalents of the queries in ``preparation``."""

from glyphmill.plans.inputs_sql import (
    VALIDATED_IMAGES,
    CURRENT_LABELS,
    IS_USABLE,
    RANKED_TRAINING_EXAMPLES,
    VALID_IMAGES,
)

ALL_EXAMPLES = "SELECT image_id, data, label, split FROM examples"

TRAINING_SPLIT = f"{ALL_EXAMPLES} WHERE split = 'train'"

INVALID_IMAGES = f"""
SELECT image_id, len(pixels)::INT AS n_rows, len(flatten(pixels))::INT AS n_values, fault
FROM {VALIDATED_IMAGES} WHERE fault IS NOT NULL
"""

EXAMPLE_COUNTS = f"""
SELECT split, label, count(*) AS n, count(*) FILTER {IS_USABLE} AS n_usable FROM examples GROUP BY ALL
"""

LABEL_COVERAGE = f"""
SELECT image_id, label, coalesce(n_labels, 0)::INT AS n_labels,
    CASE WHEN image_id NOT IN (SELECT image_id FROM raw_images) THEN 'no_image'
        WHEN label IS NULL THEN 'unlabelled' ELSE 'labelled' END AS status
FROM (SELECT image_id FROM raw_images UNION SELECT image_id FROM raw_labels)
LEFT JOIN {CURRENT_LABELS} USING (image_id)
LEFT JOIN (
    SELECT image_id, count(DISTINCT label) AS n_labels FROM raw_labels WHERE label BETWEEN 0 AND 9 GROUP BY ALL
) USING (image_id)
"""

FLOAT_GRIDS = f"SELECT image_id, pixels::FLOAT[][] AS pixels FROM {VALIDATED_IMAGES}"

FLAT_IMAGES = f"SELECT image_id, flatten(pixels)::FLOAT[] AS data FROM {VALID_IMAGES}"

IMAGES_WITH_CHANNEL_AXIS = f"""
SELECT image_id, list_transform(pixels, lambda line: list_transform(line, lambda p: [p::FLOAT])) AS tensor,
    CASE WHEN label IS NOT NULL THEN [label::FLOAT] END AS y_true
FROM {VALID_IMAGES} LEFT JOIN {CURRENT_LABELS} USING (image_id)
"""

RESHAPED_EXAMPLES = """
SELECT image_id, len(data)::INT AS n_values,
    CASE WHEN len(data) = 784
        THEN list_transform(range(28), lambda r: list_transform(data[28 * r + 1 : 28 * r + 28], lambda x: [x]))
    END AS tensor
FROM examples
"""

ACCEPTED_IMAGES = f"""
SELECT image_id, flatten(pixels)::FLOAT[] AS data, label, split
FROM {VALID_IMAGES} LEFT JOIN {CURRENT_LABELS} USING (image_id) WHERE split IN ('train', 'test')
"""

MERGED_IMAGES = f"""
WITH delivered AS ({ACCEPTED_IMAGES})
SELECT d.image_id, d.data, coalesce(d.label, e.label) AS label, d.split,
    CASE WHEN e.image_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM delivered d LEFT JOIN examples e ON d.image_id = e.image_id
UNION ALL
SELECT image_id, data, label, split, 'kept' FROM examples ANTI JOIN delivered USING (image_id)
"""

BATCH_SLOTS = f"SELECT image_id, r // 32 AS batch_no, (r % 32)::INT AS slot FROM {RANKED_TRAINING_EXAMPLES}"

WORKER_SHARDS = f"""
SELECT (r % 2)::INT AS worker, r // 32 AS batch_no, list(image_id ORDER BY r) AS image_ids,
    list(label ORDER BY r) AS labels, sum(list_sum(data::DOUBLE[])) AS pixel_sum
FROM {RANKED_TRAINING_EXAMPLES} GROUP BY 1, 2
"""

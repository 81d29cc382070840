"""DuckDB SQL equivalents of the single-layer queries in ``layers``."""

from glyphmill.plans.inputs_sql import IS_USABLE, tensor_subquery, weight_rows_subquery

_CONVOLUTION_TERMS = " + ".join(
    f"data[(p // 104 + {i}) * 28 + p // 4 % 26 + {j} + 1] * kernel[{(3 * i + j) * 4} + p % 4 + 1]"
    for i in range(3)
    for j in range(3)
)

FEATURE_MAPS = f"""
SELECT image_id, list_transform(range(2704), lambda p: (bias[p % 4 + 1] + {_CONVOLUTION_TERMS})::FLOAT) AS feature_map
FROM (SELECT *, {tensor_subquery("digits_slim", 0)} AS kernel, {tensor_subquery("digits_slim", 1)} AS bias FROM examples)
WHERE {IS_USABLE}
"""

POOLED_IMAGES = f"""
SELECT image_id, list_transform(
    list_transform(range(196), lambda p: p // 14 * 56 + p % 14 * 2 + 1),
    lambda corner: greatest(data[corner], data[corner + 1], data[corner + 28], data[corner + 29])
) AS pooled
FROM examples WHERE {IS_USABLE}
"""

LINEAR_LOGITS = f"""
SELECT image_id, bias.i::INT AS unit_no, sum(x * kernel.w) + any_value(bias.w) AS logit
FROM (SELECT image_id, unnest(range(784)) AS j, unnest(data) AS x FROM examples WHERE {IS_USABLE})
JOIN {weight_rows_subquery("digits_linear", 0)} kernel ON kernel.i // 10 = j
JOIN {weight_rows_subquery("digits_linear", 1)} bias ON kernel.i % 10 = bias.i
GROUP BY 1, 2
"""

ACTIVATED_EMBEDDINGS = """
SELECT vec_id, pos::INT AS pos, greatest(x, 0) AS relu, power / sum(power) OVER (PARTITION BY vec_id) AS softmax
FROM (
    SELECT *, exp(x - max(x) OVER (PARTITION BY vec_id)) AS power
    FROM (
        SELECT vec_id, unnest(range(len(embedding))) AS pos, unnest(embedding)::DOUBLE AS x
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    )
)
"""

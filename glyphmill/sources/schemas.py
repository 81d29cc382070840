"""Explicit table schemas, so that reads never open files just for schema inference."""

# Raw scans as 2D pixel arrays. Scans may be redelivered: rows with the same image_id are duplicates.
RAW_IMAGES = (
    "image_id bigint, writer_id bigint, split string, pixels array<array<smallint>>, "
    "scanned_at timestamp, received_at timestamp"
)
# Labels and their corrections.
RAW_LABELS = "image_id bigint, label int, labelled_at timestamp"
# The image table: one row per image, with unscaled pixels flattened in row-major order.
EXAMPLES = "image_id bigint, data array<float>, label int, split string"
# The legacy image table, which has no key and wraps the label in an array.
KEYLESS_IMAGES = "data array<float>, y_true array<float>"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

PREDICTIONS = "image_id bigint, label int, prediction array<float>"
# Predictions from multiple scoring runs. Rows with the same (run_id, image_id) are duplicates.
PAST_PREDICTIONS = (
    "image_id bigint, run_id bigint, prediction array<float>, scored_at timestamp"
)
SCORING_RUNS = "run_id bigint, model_tag string, started_at timestamp"

# Metrics reported by each worker after each batch. Rows that match on the first five columns are duplicates.
STEP_REPORTS = (
    "training_id bigint, epoch int, step int, worker int, attempt int, "
    "n int, loss_sum double, n_correct int, reported_at timestamp"
)

SAVED_MODELS = "model_name string, topology string, saved_at timestamp"
MODEL_WEIGHTS = (
    "model_name string, tensor_no int, shape array<int>, weights array<float>"
)
# Single-model folder: one row per tensor, with the topology and training settings repeated on each row.
MODEL_TENSORS = "tensor_no int, layer_no int, kind string, tensor_name string, shape array<int>, weights array<float>"
MODEL_FOLDER = f"{MODEL_TENSORS}, topology string, settings string"

SCHEMAS_BY_TABLE = {
    "raw_images": RAW_IMAGES,
    "raw_labels": RAW_LABELS,
    "examples": EXAMPLES,
    "keyless_images": KEYLESS_IMAGES,
    "embeddings": EMBEDDINGS,
    "past_predictions": PAST_PREDICTIONS,
    "scoring_runs": SCORING_RUNS,
    "step_reports": STEP_REPORTS,
    "saved_models": SAVED_MODELS,
    "model_weights": MODEL_WEIGHTS,
}

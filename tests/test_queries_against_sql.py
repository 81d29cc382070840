"""Compare every query expressible in SQL against DuckDB on sample, edge-case and empty tables."""

import pytest

from glyphmill.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    records,
    records_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

QUERIES = {
    preparation.read_examples: preparation_sql.ALL_EXAMPLES,
    preparation.load_split: preparation_sql.TRAINING_SPLIT,
    preparation.write_examples: preparation_sql.ALL_EXAMPLES,
    preparation.validate_images: preparation_sql.INVALID_IMAGES,
    preparation.count_examples: preparation_sql.EXAMPLE_COUNTS,
    preparation.attach_labels: preparation_sql.LABEL_COVERAGE,
    preparation.cast_tensor: preparation_sql.FLOAT_GRIDS,
    preparation.flatten_tensor: preparation_sql.FLAT_IMAGES,
    preparation.add_channel_axis: preparation_sql.IMAGES_WITH_CHANNEL_AXIS,
    preparation.reshape_tensor: preparation_sql.RESHAPED_EXAMPLES,
    preparation.ingest_images: preparation_sql.ACCEPTED_IMAGES,
    preparation.merge_image_delivery: preparation_sql.MERGED_IMAGES,
    preparation.assign_batches: preparation_sql.BATCH_SLOTS,
    preparation.shard_examples: preparation_sql.WORKER_SHARDS,
    scoring.predict: scoring_sql.VECTOR_PROBABILITIES,
    scoring.write_predictions: scoring_sql.LATEST_PREDICTIONS,
    scoring.read_predictions: scoring_sql.STORED_PREDICTIONS,
    evaluation.vector_accuracy: evaluation_sql.VECTOR_ACCURACY,
    records.decode_class: records_sql.PREDICTED_CLASSES,
    records.match_predictions: records_sql.MATCHED_PREDICTIONS,
    records.evaluate_predictions: records_sql.RUN_ACCURACY,
    records.cross_entropy: records_sql.RUN_LOSS,
    records.top_k_accuracy: records_sql.TOP_K_HITS,
    records.class_report: records_sql.PRECISION_AND_RECALL,
    records.confidence_calibration: records_sql.CALIBRATION_BINS,
    records.class_auc: records_sql.ROC_AREAS,
    records.acceptance_threshold: records_sql.ACCEPTANCE_THRESHOLDS,
    records.prediction_changes: records_sql.PREDICTION_CHANGES,
    records.training_history: records_sql.EPOCH_HISTORY,
    records.training_throughput: records_sql.TRAINING_THROUGHPUT,
    streams.stream_ingest_images: preparation_sql.ACCEPTED_IMAGES,
    streams.stream_accuracy: streams_sql.DRAINED_RUN_ACCURACY,
    streams.stream_training_progress: streams_sql.TRAINING_PROGRESS,
}


def test_throughput_handles_block_boundaries_step_gaps_and_out_of_order_timestamps(
    spark, tmp_path
):
    reports = spark.range(3001).selectExpr(
        "if(id < 3000, id % 2, 7) AS training_id",
        "int(id div 1000) AS epoch",
        "int(id % 1000 div 6 * 97) AS step",
        "int(id % 3) AS worker",
        "1 AS attempt",
        "int(id % 5) AS n",
        "timestamp_micros(id * 1000 + pmod(hash(id), 9) * 2000) AS reported_at",
    )
    reports.union(reports).write.parquet(f"{tmp_path}/step_reports.parquet")
    expected = run_sql(tmp_path, records_sql.TRAINING_THROUGHPUT)
    assert_same_table(
        records.training_throughput(spark, str(tmp_path)).toArrow(), expected
    )

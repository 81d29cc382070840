import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from glyphmill.llm import files


def test_failed_write_leaves_no_partial_file_and_preserves_existing_file(tmp_path):
    with files.created(f"file:{tmp_path}/shard") as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), files.created(f"file:{tmp_path}/shard") as file:
        file.write(b"half")
        raise RuntimeError("stop")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "shard": b"whole"
    }


def test_failed_commit_can_be_retried(spark, out):
    failing_df = spark.range(4).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("stop")).alias("id")
    )
    with pytest.raises(PySparkException):
        files.write_manifest(failing_df, out)
    assert not files.is_committed(spark, out)
    files.write_manifest(spark.range(4), out)
    assert files.read_manifest(spark, out, "id bigint").count() == 4

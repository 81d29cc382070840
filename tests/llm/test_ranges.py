from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from glyphmill.llm.numerics import array_literal
from glyphmill.llm.ranges import MAX_SHARDS, ShardRanges
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize(
    "hot_ids", [[], [None], [2**62 + 7, 2**62 + 8], [None, -(2**63), 2**63 - 1]]
)
def test_shards_are_balanced_and_ordered_under_key_skew(spark, hot_ids):
    ids = [2**62 + n for n in range(1200)] + hot_ids * 600
    docs = make_documents_df(spark, [(doc_id, str(n)) for n, doc_id in enumerate(ids)])
    partitioned_df = ShardRanges.balanced(docs, "doc_id", lit(1), len(ids), 15).deal(
        docs, "doc_id", col("text")
    )
    rows = (
        partitioned_df.sortWithinPartitions("doc_id")
        .withColumn("shard", spark_partition_id())
        .collect()
    )
    assert [row.doc_id for row in rows] == sorted(
        ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert max(Counter(row.shard for row in rows).values()) < 2 * len(ids) / 15


def test_large_array_literal_is_exact_and_constant_folded(spark):
    bounds = 2**63 - 1 - np.arange(MAX_SHARDS)
    bounds_df = spark.range(3).select(array_literal(bounds)[col("id")].alias("bound"))
    assert [row.bound for row in bounds_df.collect()] == bounds[:3].tolist()
    assert (
        "json" not in bounds_df._jdf.queryExecution().optimizedPlan().toString().lower()
    )

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from glyphmill.llm import queries, word_cache
from glyphmill.llm.ragged import Ragged
from glyphmill.llm.token_files import read_token_files, write_token_files
from glyphmill.llm.tokenizer import build_text_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_SAMPLES,
    edge_case_texts,
    make_documents_df,
    random_text,
    has_same_rows,
)
from tests.support import read_arrow


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def encode(byte_tokenizer):
    encoder = build_text_encoder(Path(byte_tokenizer).read_bytes())
    assert isinstance(encoder, word_cache.WordCache)
    return (
        lambda texts: encoder(Ragged.of_text(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def read_token_rows(spark, token_dir):
    rows = read_token_files(spark, token_dir).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@given(edge_case_texts)
@settings(max_examples=500, deadline=None)
def test_word_cache_encoding_matches_reference_tokenizer(encode, library, texts):
    assert encode(texts) == [encode_token_ids(library, text) for text in texts]


def test_encoding_is_correct_after_full_cache_resets(encode, library, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHED_WORDS", 10)
    for seed in (1, 2, 1):
        assert encode([random_text(50, seed)]) == [
            encode_token_ids(library, random_text(50, seed))
        ]


def test_query_matches_reference_tokenizer(spark, sample_dir, library):
    docs = read_arrow(sample_dir, "documents").sort_by("doc_id").to_pylist()
    encoded_docs = [encode_token_ids(library, doc["text"]) + [0] for doc in docs]
    expected = [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, token_ids, start in zip(
            docs, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    assert has_same_rows(queries.store_token_ids(spark, sample_dir), expected)


def test_edge_case_rows_are_stored_in_order_and_can_be_memory_mapped(
    spark, byte_tokenizer, library, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "b tie"),
        (-5, "b tie"),
        *enumerate(EDGE_CASE_SAMPLES),
        (2**62, "last"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"start": lit("clash"), "ids": lit(1)}
    )
    token_dir = str(tmp_path / "with space%20")
    manifest = (
        write_token_files(docs, token_dir, byte_tokenizer, 50256, min_shard_docs=2)
        .orderBy("shard_no")
        .collect()
    )

    expected = [
        (doc_id, encode_token_ids(library, text) + [50256]) for doc_id, text in rows
    ]
    assert read_token_rows(spark, token_dir) == expected
    assert len(manifest) > 1
    memmaps = [
        np.memmap(f"{token_dir}/{shard.stem}.bin", "<u2", "r") for shard in manifest
    ]
    assert np.concatenate(memmaps).tolist() == [
        token for _, ids in expected for token in ids
    ]
    end_offsets = [
        shard.base + np.memmap(f"{token_dir}/{shard.stem}.idx", "<u8", "r")[1:]
        for shard in manifest
    ]
    assert np.concatenate(end_offsets).tolist() == list(
        accumulate(len(ids) for _, ids in expected)
    )


def test_fallback_encoder_disables_truncation_and_large_ids_use_uint32(
    spark, tmp_path, out
):
    config = json.loads(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text())
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    config["truncation"] = {"max_length": 4, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "cutting.json").write_text(json.dumps(config))
    text = "Mixed CASE,  " + random_text(30, 0)
    manifest = write_token_files(
        make_documents_df(spark, [(1, text)]),
        out,
        str(tmp_path / "cutting.json"),
        end_id=70000,
    )
    assert manifest.first().dtype == "<u4"
    assert read_token_rows(spark, out) == [
        (1, encode_token_ids(reference_tokenizer, text) + [70000])
    ]


def test_rejects_reading_uncommitted_and_overwriting_committed_output(
    spark, byte_tokenizer, out
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, out)
    assert (
        write_token_files(make_documents_df(spark, []), out, byte_tokenizer, 0).count()
        == 0
    )
    assert read_token_rows(spark, out) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), out, byte_tokenizer, 0)


def test_reading_truncated_file_raises(spark, byte_tokenizer, out):
    shard = write_token_files(
        make_documents_df(spark, [(1, random_text(20, 0))]), out, byte_tokenizer, 0
    ).first()
    shard_path = Path(out, f"{shard.stem}.bin")
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="smaller than requested"):
        read_token_files(spark, out).collect()


def test_files_do_not_depend_on_row_order_or_partitioning(
    spark, byte_tokenizer, tmp_path
):
    rows = [(n**7 - 2**62, random_text(5, n)) for n in range(500)] + [
        (2**63 - 1 - n, "close ids") for n in range(9)
    ]

    def write_and_read_files(name, docs):
        write_token_files(
            docs, str(tmp_path / name), byte_tokenizer, 0, min_shard_docs=100
        )
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("part-*")
        }

    first_output = write_and_read_files("first", make_documents_df(spark, rows, 1))
    assert (
        len(first_output) == 3 * 5
        and write_and_read_files("second", make_documents_df(spark, rows[::-1], 7))
        == first_output
    )
    assert [
        row[0] for row in read_token_rows(spark, str(tmp_path / "first"))
    ] == sorted(row[0] for row in rows)


def test_rows_with_skewed_or_null_ids_are_distributed_across_shards(
    spark, byte_tokenizer, library, out
):
    rows = [
        (doc_id, random_text(5, n))
        for n, doc_id in enumerate([None] * 200 + sorted([*range(200), *[77] * 200]))
    ]
    manifest = write_token_files(
        make_documents_df(spark, rows), out, byte_tokenizer, 0, min_shard_docs=1
    ).collect()
    assert max(shard.n_docs for shard in manifest) < 150
    stored_rows = read_token_rows(spark, out)
    assert [doc_id for doc_id, _ in stored_rows] == [doc_id for doc_id, _ in rows]
    assert sorted(stored_rows, key=str) == sorted(
        ((doc_id, encode_token_ids(library, text) + [0]) for doc_id, text in rows),
        key=str,
    )

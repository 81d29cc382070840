import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from glyphmill.llm import queries
from glyphmill.llm.warc import WarcWriter, read_archive
from tests.llm.corpora import EDGE_CASE_SAMPLES, random_text, has_same_rows
from tests.support import read_arrow

# Synthetic pages; a third of them share the same payload.
PAGES = [
    (n * 3 - 100, f"https://example.com/{n}", random_text(80, n if n % 3 else "hot"))
    for n in range(600)
]
SMALL_FILE_OPTIONS = {"file_bytes": 20_000, "shard_bytes": 150_000}


def table(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    response_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        is_revisit = response_ids[payload] != page_id and len(payload) >= min_bytes
        type_and_ref = (
            ("revisit", response_ids[payload]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def select_summary_columns(records):
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_warc_files(directory):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(directory).glob("*.warc.gz"))
    }


def test_query_reports_every_page(spark, sample_dir):
    pages = [
        tuple(page.values()) for page in read_arrow(sample_dir, "pages").to_pylist()
    ]
    assert has_same_rows(
        select_summary_columns(queries.archive_pages(spark, sample_dir)),
        expected_records(pages),
    )


def test_files_are_sorted_rolled_and_well_formed(spark, out):
    manifest = (
        WarcWriter(**SMALL_FILE_OPTIONS)
        .write(table(spark, PAGES), out)
        .orderBy("file")
        .collect()
    )
    assert has_same_rows(
        select_summary_columns(read_archive(spark, out)), expected_records(PAGES)
    )
    files = read_warc_files(out)
    assert [(e.file, e.n_bytes, e.sha256) for e in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert (
        max(map(len, files.values())) <= 20_000
        and len(files) > len({name[:11] for name in files}) > 2
    )

    records = []
    remaining = gzip.decompress(b"".join(files.values()))
    while remaining:
        raw_headers, remaining = remaining.split(b"\r\n\r\n", 1)
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        length = int(headers["Content-Length"])
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        assert (
            base64.b32decode(headers["WARC-Block-Digest"][5:])
            == hashlib.sha1(remaining[:length]).digest()
        )
        records.append(headers)
        remaining = remaining[length + 4 :]
    assert [int(record["Page-ID"]) for record in records if "Page-ID" in record] == [
        page[0] for page in PAGES
    ]
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(records)
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_output_is_byte_identical_across_plans_and_task_retries(
    spark, request, tmp_path
):
    class FailOnceWriter(WarcWriter):
        def _info(self, name):
            if name.endswith("1.warc.gz") and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            return super()._info(name)

    WarcWriter(**SMALL_FILE_OPTIONS).write(table(spark, PAGES), str(tmp_path / "a"))
    request.getfixturevalue("large_scale_plans")
    FailOnceWriter(**SMALL_FILE_OPTIONS).write(
        table(spark, PAGES[::-1]).repartition(5), str(tmp_path / "b c")
    )
    assert read_warc_files(tmp_path / "a") == read_warc_files(tmp_path / "b c")


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_handles_edge_case_payloads_and_urls(spark, out, min_bytes):
    # Synthetic inputs that attempt to inject a WARC record and a header.
    htmls = [*EDGE_CASE_SAMPLES, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"] * 2
    urls = [None, "", "http://example.com/é x\r\nWARC-Type: forged"]
    pages = [(2**62 + n, urls[n % 3], html) for n, html in enumerate(htmls)]
    colliding_df = table(spark, pages).withColumns(
        {name: lit("clash") for name in ("payload", "sha1", "shard")}
    )
    WarcWriter(min_revisit_bytes=min_bytes).write(colliding_df, out)
    records = read_archive(spark, out)
    assert has_same_rows(
        select_summary_columns(records), expected_records(pages, min_bytes)
    )
    for row in records.collect():
        assert row.html == (
            (htmls[row.page_id - 2**62] or "")
            if row.record_type == "response"
            else None
        )
        assert row.url in (
            "about:blank",
            "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20forged",
        )


def test_handles_null_ids_and_duplicate_rows(spark, out):
    pages = [
        (page_id, None, html)
        for page_id, html in zip([None, None, 1, 1, 2, 2, 2], "abaaaac")
    ]
    WarcWriter().write(table(spark, pages), out)
    expected = [
        (None, "b", None),
        (2, "a", None),
        (2, "c", None),
        *((page_id, None, 2) for page_id in (None, 1, 1, 2)),
    ]
    assert has_same_rows(
        read_archive(spark, out).select("page_id", "html", "refers_to"), expected
    )


def test_reads_only_files_listed_in_manifest(spark, out):
    assert WarcWriter().write(table(spark, []), out).collect() == []
    Path(out, "part-000000-00000.warc.gz").write_bytes(b"left by a lost task")
    assert read_archive(spark, out).collect() == []
    with pytest.raises(FileExistsError):
        WarcWriter().write(table(spark, []), out)


def test_truncated_file_raises(spark, out):
    file = Path(out, WarcWriter().write(table(spark, PAGES[:3]), out).first().file)
    file.write_bytes(file.read_bytes()[:-5])
    with pytest.raises(Exception, match="cut short"):
        read_archive(spark, out).collect()


def test_skewed_page_id_is_split_across_shards_and_revisits_still_resolve(spark, out):
    pages = [*PAGES, *((1, None, random_text(80, n)) for n in range(300))]
    manifest = WarcWriter(shard_bytes=80_000).write(table(spark, pages), out).collect()
    assert max(entry.n_records for entry in manifest) < 150
    assert has_same_rows(
        select_summary_columns(read_archive(spark, out)), expected_records(pages)
    )

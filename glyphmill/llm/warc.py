"""Archive web pages as sorted, deduplicated WARC files that are byte-for-byte reproducible."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    length,
    lit,
    min_by,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphmill.llm import files, warc_records
from glyphmill.llm.batches import CHUNK_BYTES, iter_chunks, map_batches
from glyphmill.llm.ranges import ShardRanges
from glyphmill.llm.warc_records import build_compressed_record, record_id, target_uri
from glyphmill.llm.workspace import Workspace, workspace
from glyphmill.sources.folders import qualify_path

MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "html string, file string, offset bigint"
)
# Approximate header size per record, so that empty pages also count towards size estimates.
HEADER_BYTES = 512
# Split a small archive into up to MIN_SHARDS shards of at least MIN_SHARD_BYTES so it is written in parallel.
MIN_SHARDS = 24
MIN_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class WarcWriter:
    """Write pages to WARC files, range-partitioned by page id into about ``shard_bytes`` of payload per task.

    Each task rolls over to a new file before the compressed size would exceed ``file_bytes``. A file only exceeds
    that limit if it holds a single oversized record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records that refer to it. Every record uses ``date`` as its WARC-Date.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 1 << 28
    shard_bytes: int = 1 << 30
    min_revisit_bytes: int = 0
    compression_level: int = 4

    def write(
        self,
        pages: DataFrame,
        folder: str,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> DataFrame:
        """Write one record per row and return the manifest. Fails if the folder is already committed.

        Payloads are shuffled only once. Null html becomes an empty payload, and a null or empty url becomes
        "about:blank". Null ids sort first and are omitted from the record. Among rows with the same id and payload,
        all but the first by url become revisits. A skewed id (including null) large enough for several shards is
        distributed across them by payload digest. Empty input yields an empty manifest. Extra columns are ignored.
        """
        spark = pages.sparkSession
        files.require_uncommitted(spark, folder)
        output_path = qualify_path(spark, folder)
        schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))
        payload = coalesce(col(html_col), lit("")).cast("binary")
        df = pages.select(col(id_col).cast("long"), url_col, payload).toDF(
            "page_id", "url", "payload"
        )
        sha1 = unhex(F.sha1("payload"))

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sorted_rows = chain.from_iterable(
                chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
            )
            for entry in self._roll(
                self._records(sorted_rows), output_path, TaskContext.get().partitionId()
            ):
                yield pa.RecordBatch.from_pylist([entry], schema)

        with workspace(spark, "warc") as ws:
            metadata_df = ws.store(
                df.withColumns({"sha1": sha1, "size": length("payload")}).drop(
                    "payload"
                )
            ).df
            # Union in revisit markers that sort just before their pages, to avoid a join on the payload rows.
            combined_df = df.unionByName(
                self._revisit_notes(metadata_df, ws), allowMissingColumns=True
            )
            digest = coalesce("sha1", sha1)
            sharded_df = (
                self._ranges(metadata_df)
                .deal(combined_df, "page_id", digest)
                .withColumn("sha1", digest)
            )
            sorted_df = sharded_df.sortWithinPartitions(
                "page_id", "sha1", col("payload").isNotNull(), "url"
            )
            manifest = ws.store(map_batches(sorted_df, write_shard, MANIFEST_SCHEMA))
            files.write_manifest(
                manifest.df.coalesce(1).sortWithinPartitions("file"), folder
            )
        return files.read_manifest(spark, folder, MANIFEST_SCHEMA)

    def _revisit_notes(self, metadata_df: DataFrame, ws: Workspace) -> DataFrame:
        """Return a marker with the ``original`` id and url for each page whose payload also occurs at a larger id."""
        eligible_df = metadata_df.where(col("size") >= self.min_revisit_bytes)
        # Order by id descending (nulls last), then by url ascending.
        sort_key = struct(col("page_id").isNull(), bitwise_not("page_id"), "url")
        originals_df = eligible_df.groupBy("sha1").agg(
            min_by(struct("page_id", "url"), sort_key).alias("original"),
            F.count("*").alias("n"),
        )
        duplicates_df = eligible_df.join(
            ws.store(originals_df.where(col("n") > 1).drop("n")).lookup, "sha1"
        )
        revisits_df = duplicates_df.where(
            ~col("page_id").eqNullSafe(col("original.page_id"))
        )
        return revisits_df.select("page_id", "sha1", "original")

    def _ranges(self, metadata_df: DataFrame) -> ShardRanges:
        """Compute page id ranges that balance the shards by size in bytes."""
        row_bytes = col("size").cast("long") + HEADER_BYTES
        total_bytes = metadata_df.agg(F.sum(row_bytes)).first()[0] or 1
        n_shards = max(
            -(-total_bytes // self.shard_bytes),
            min(total_bytes // MIN_SHARD_BYTES, MIN_SHARDS),
        )
        return ShardRanges.balanced(
            metadata_df, "page_id", row_bytes, total_bytes, n_shards
        )

    def _records(self, rows: Iterator[dict]) -> Iterator[tuple[int | None, bytes]]:
        for (page_id, _), group in groupby(rows, itemgetter("page_id", "sha1")):
            original, copy_counter = None, count()
            for row in group:
                if row["payload"] is None:
                    original = row["original"]
                    continue
                yield page_id, self._record(row, next(copy_counter), original)
                if original is None and len(row["payload"]) >= self.min_revisit_bytes:
                    original = row

    def _record(self, page: dict, copy_index: int, original: dict | None) -> bytes:
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id(page["page_id"], page["sha1"], copy_index),
            "WARC-Date": self.date,
            "WARC-Target-URI": target_uri(page["url"]),
            "WARC-Payload-Digest": warc_records.format_digest(page["sha1"]),
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        http_headers = warc_records.build_http_headers(len(page["payload"]))
        if not original:
            return build_compressed_record(
                headers, http_headers + page["payload"], self.compression_level
            )
        headers |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["page_id"], page["sha1"], 0),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original["page_id"],
        }
        return build_compressed_record(headers, http_headers, self.compression_level)

    def _info(self, filename: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(filename, self.date),
            "WARC-Date": self.date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        fields = b"software: glyphmill\r\nformat: WARC File Format 1.1\r\n"
        return build_compressed_record(headers, fields, self.compression_level)

    def _roll(
        self, records: Iterator[tuple[int | None, bytes]], folder: str, shard_id: int
    ) -> Iterator[dict]:
        """Write the records, rolling over to a new file at the size limit, and yield a manifest entry per file."""
        pending = next(records, None)
        file_counter = count()
        while pending:
            filename = f"part-{shard_id:06d}-{next(file_counter):05d}.warc.gz"
            warcinfo = self._info(filename)
            first_id = pending[0]
            n_records = 0
            checksum = hashlib.sha256(warcinfo)
            n_bytes = len(warcinfo)
            with files.created(f"{folder}/{filename}") as file:
                file.write(warcinfo)
                while pending and (
                    not n_records or n_bytes + len(pending[1]) <= self.file_bytes
                ):
                    last_id, record = pending
                    file.write(record)
                    checksum.update(record)
                    n_bytes += len(record)
                    n_records += 1
                    pending = next(records, None)
            stats = {
                "n_records": n_records,
                "n_bytes": n_bytes,
                "first_page_id": first_id,
                "last_page_id": last_id,
            }
            yield {"file": filename, "sha256": checksum.hexdigest(), **stats}


def read_archive(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """Read the files in the manifest as one row per page record, validating all digests and record counts.

    ``payload_bytes`` and ``payload_digest`` (base32, without a prefix) always describe the full payload. For a
    revisit record, ``html`` is null and ``refers_to`` is the page id of the response record.
    """
    manifest = files.read_manifest(spark, folder, MANIFEST_SCHEMA)
    input_path = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_file(input_path, entry, with_html):
                rows.append(row)
                n_bytes += HEADER_BYTES + len(row["html"] or "")
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def _read_file(folder: str, entry: dict, with_html: bool) -> Iterator[dict]:
    filename, n_records = entry["file"], 0
    with files.open_input_file(f"{folder}/{filename}") as file:
        for offset, headers, block in warc_records.read_records(file):
            if headers["WARC-Type"] == "warcinfo":
                continue
            http_headers, payload = warc_records.split_headers(block)
            is_response, digest = (
                headers["WARC-Type"] == "response",
                headers["WARC-Payload-Digest"],
            )
            if is_response and warc_records.compute_digest(payload) != digest:
                raise ValueError(
                    f"the payload at byte {offset} of {filename} does not match its digest"
                )
            n_records += 1
            yield {
                "page_id": _number(headers.get("Page-ID")),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "refers_to": _number(headers.get("Refers-To-Page-ID")),
                "payload_bytes": (
                    len(payload) if is_response else int(http_headers["Content-Length"])
                ),
                "payload_digest": digest.removeprefix("sha1:"),
                "html": (
                    payload.decode(errors="replace")
                    if is_response and with_html
                    else None
                ),
                "file": filename,
                "offset": offset,
            }
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{filename} holds {n_records} records, but the manifest lists {entry['n_records']}"
        )


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)

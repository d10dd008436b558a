"""Write pages as WARC 1.1 archives, read archives, and assemble their records into captures.

I/O uses Spark's built-in readers and committers, so archives can be stored on any file system that
Spark supports, and task retries do not leave duplicate files.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from toolcast.llm.corpus import stored
from toolcast.llm.warc_records import (
    RECORD_SCHEMA,
    OriginalResponse,
    build_capture_records,
    gzip_member,
    parse_records,
)
from toolcast.operators.joins import lookup, union_by_name
from toolcast.sources.files import list_names, resolve_path

BLOCK_BYTES = 1 << 20
MAX_ARCHIVE_BYTES = 32 << 20
CAPTURE_TYPES = ("response", "revisit", "resource")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Write each row of (`page_id`, `url`, `html`) as a request, a response or revisit, and a metadata record.

    `folder` must not exist yet. The output is `.warc.gz` files of up to about `archive_bytes`, with one
    gzip member per record. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page
    with the lowest ID becomes the response and the rest become revisits. Null IDs sort last, and ties
    are broken by URL.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes
    `about:blank`. Duplicate rows produce separate captures. Other columns are ignored, and empty input
    produces archives with no records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    page_payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    )
    page_payloads = page_payloads.withColumn("digest", F.unhex(F.sha1("payload")))
    should_dedup = F.length("payload") >= min_revisit_bytes
    sort_keys = [F.col("page_id").isNull().alias("unnumbered"), "page_id", "url"]

    # Each task shuffles only one payload per digest; revisits do not need the payload.
    originals = (
        page_payloads.where(should_dedup)
        .groupBy("digest")
        .agg(F.min(F.struct(*sort_keys, "payload")).alias("first"))
    )
    responses = originals.select(
        "digest",
        "first.page_id",
        "first.url",
        "first.payload",
        F.lit(True).alias("shared"),
    )
    page = F.struct(*sort_keys, F.monotonically_increasing_id().alias("row"))
    visits = stored(
        page_payloads.where(should_dedup).select("digest", page.alias("page")), "visits"
    )
    visits = lookup(
        visits, visits.groupBy("digest").agg(F.min("page").alias("first")), ["digest"]
    )
    revisits = visits.where(F.col("page.row") != F.col("first.row")).select(
        "digest",
        "page.page_id",
        "page.url",
        F.col("first.url").alias("first_url"),
        F.lit(True).alias("shared"),
    )

    captures = union_by_name(
        [
            responses,
            revisits,
            *([page_payloads.where(~should_dedup)] if min_revisit_bytes > 0 else []),
        ]
    )
    serialise = partial(
        _blocks, date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", crawl=uuid4()
    )
    # Each block omits its trailing zero byte, which the text writer restores as the line separator.
    blocks = captures.mapInArrow(serialise, "block binary").select(
        F.col("block").cast("string")
    )
    blocks.write.option("maxRecordsPerFile", max(1, archive_bytes // BLOCK_BYTES)).text(
        folder, "none", "\x00"
    )
    _rename_archive_files(pages.sparkSession, folder)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in `folder` into one `RECORD_SCHEMA` row per record.

    Each task holds one raw file in memory and decodes it record by record. If `payloads` is false,
    payloads are measured and verified but not returned. A corrupt record fails the job with an error
    that names the file.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        partial(_parse_archive_batches, payloads=payloads),
        from_arrow_schema(RECORD_SCHEMA),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return `capture_id`, `request`, `response` and a `metadata` array for each response, revisit or resource.

    Two records are linked if either references the other in `WARC-Concurrent-To`, even across files.
    Metadata may also be linked through the request. `request` is null if there is none; if there are
    several, the one with the lowest ID is used. Duplicate and orphaned records are dropped.
    """
    records = stored(records.select(*RECORD_SCHEMA.names), "records")
    record_type = F.col("record_type")

    def filter_by_type(*record_types: str) -> DataFrame:
        return records.where(record_type.isin(*record_types)).select(
            "record_id", F.struct("*").alias("record")
        )

    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = references.select(
        F.stack(F.lit(2), "record_id", "other", "other", "record_id").alias(
            "record_id", "other"
        )
    )
    capture_ids = filter_by_type(*CAPTURE_TYPES).select(
        F.col("record_id").alias("capture_id"), F.col("record_id").alias("other")
    )
    direct_links = stored(
        links.join(capture_ids, "other").select("capture_id", "record_id"), "concurrent"
    )
    requests = direct_links.join(filter_by_type("request"), "record_id")
    indirect_links = links.join(
        requests.select("capture_id", F.col("record_id").alias("other")), "other"
    ).drop("other")
    metadata = direct_links.unionByName(indirect_links).join(
        filter_by_type("metadata"), "record_id"
    )

    parts = [
        requests.select("capture_id", F.col("record").alias("request")),
        filter_by_type(*CAPTURE_TYPES).toDF("capture_id", "response"),
        metadata.select("capture_id", F.col("record").alias("metadata")),
    ]
    return (
        union_by_name(parts)
        .groupBy("capture_id")
        .agg(
            F.min("request").alias("request"),
            F.min("response").alias("response"),
            F.sort_array(F.collect_set("metadata")).alias("metadata"),
        )
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], date: str, crawl: UUID
) -> Iterator[pa.RecordBatch]:
    block = bytearray()
    for batch in batches:
        for start in range(0, len(batch), 256):
            for page in batch[start : start + 256].to_pylist():
                # Derive the response ID from the digest so a response and its revisits can compute it independently.
                response_id = (
                    uuid5(crawl, page["digest"].hex()) if page["shared"] else uuid4()
                )
                original = OriginalResponse(
                    response_id, page["first_url"], page["digest"]
                )
                for record in build_capture_records(
                    page["page_id"], page["url"], page["payload"], original, date
                ):
                    block += gzip_member(record)
                if len(block) >= BLOCK_BYTES:
                    yield pa.record_batch({"block": [bytes(block[:-1])]})
                    block.clear()
    if block:
        yield pa.record_batch({"block": [bytes(block[:-1])]})


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Change the extension of the text writer's output files from `.txt` to `.warc.gz`."""
    for name in list_names(spark, folder):
        if name.endswith(".txt"):
            file_system, source_path = resolve_path(spark, f"{folder}/{name}")
            if not file_system.rename(
                source_path,
                resolve_path(spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz")[1],
            ):
                raise OSError(f"Could not rename {folder}/{name}")


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record in parse_records(path, content.as_py()):
                rows.append(record if payloads else record | {"payload": None})
                estimated_bytes += record["payload_bytes"] + 1024
                if estimated_bytes >= 8 * BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

"""Write pages to WARC 1.1 archives, and look up individual captures through the index.

An archive folder contains `warc/`, with one gzip member per record, and `index/`. Duplicate
payloads are stored once. The index line of a revisit also holds the location of the original
response, so reading any capture takes at most two range reads.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.capture_index import (
    MANIFEST_FILE,
    domain_prefixes,
    escape_url,
    find_lines,
    url_sort_key,
    url_prefixes,
    write_index,
)
from shelfcast.llm.members import MemberLocation, read_members, write_members
from shelfcast.llm.text import to_utf8_bytes
from shelfcast.operators.series import default_partitions
from shelfcast.operators.skew import skew_left_join
from shelfcast.runtime import materialize
from shelfcast.sources import files

# The standard WARC profile for a revisit whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
RECORD_OVERHEAD_BYTES = 4096
READ_BATCH_SIZE = 256
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


class WarcRecord(NamedTuple):
    """The header fields of a WARC record and the body of its HTTP response."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        return int(self.fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in self.fields else None


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 512 << 20,
    block_lines: int = 1000,
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`), and index the records.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id is written as a response and the others as revisits of it. Files roll
    over after about `file_bytes` of uncompressed records. `captured_at` defaults to now.

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and a page without
    an id is always a response. Duplicate rows are all written, and other columns are ignored. Empty
    input produces an empty index. Raises `FileExistsError` if `folder` holds a completed archive.
    """
    if files.exists(pages.sparkSession, f"{folder}/index/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds an archive")
    moment = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = pages.select(
        F.col("page_id").cast("long"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    records_to_write = records.join(
        _find_revisits(records, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    written_records = materialize(
        records_to_write.withColumn("task", F.spark_partition_id()).mapInArrow(
            partial(_write_files, f"{folder}/warc", moment, file_bytes),
            "key string, page_id long, digest string, refers_to long, file string, offset long, length long",
        )
    )
    write_index(
        materialize(_build_index_lines(written_records, moment)),
        f"{folder}/index",
        block_lines,
    )


def read_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Read all captures of each `url` as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit includes the payload and page id of its original response. URLs that differ only in
    scheme, host case, default port or fragment are equivalent, and duplicate lookups return a
    capture once. Returned URLs are percent-encoded. A URL that was never captured yields no rows.
    """
    return _read_by_prefixes(urls.select(to_utf8_bytes("url")), folder, url_prefixes)


def read_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Read the captures of each distinct `domain` and its subdomains, as in `read_urls`."""
    return _read_by_prefixes(
        domains.select(to_utf8_bytes("domain")), folder, domain_prefixes
    )


def parse_record(content: bytes) -> WarcRecord:
    """Parse one WARC record, raising an error if its length does not match `Content-Length`."""
    header, _, block = content.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(block) != int(fields["Content-Length"]) + 4
    ):
        raise ValueError(f"Damaged WARC record {fields.get('WARC-Record-ID')}")
    return WarcRecord(fields, block[:-4].partition(b"\r\n\r\n")[2])


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` and `digest` of each revisit, with the id and URL of its original response."""
    eligible_records = records.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(eligible_records.drop("payload"))
    digest_groups = digests.groupBy("digest").agg(
        F.expr("max(struct(page_id, url)) AS last"), F.count("*").alias("n")
    )
    responses = digest_groups.where("n > 1").selectExpr(
        "digest", "last.page_id AS refers_to", "last.url AS response_url"
    )
    with_responses = skew_left_join(
        digests.drop("url"), materialize(responses), "digest"
    )
    return materialize(with_responses.where("page_id < refers_to").distinct())


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_record(page: Mapping[str, Any], record_no: int, date: str) -> bytes:
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _record_id(
            date, page["task"], record_no, page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To-Target-URI"] = escape_url(page["response_url"])
        fields["WARC-Refers-To-Date"] = date
    fields["Content-Length"] = len(block)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _write_files(
    folder: str, moment: datetime, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    pages = enumerate(chain.from_iterable(batch.to_pylist() for batch in batches))

    def iter_file_records(
        first_page: tuple[int, dict],
    ) -> Iterator[tuple[tuple, bytes]]:
        total_bytes = 0
        for record_no, page in chain([first_page], pages):
            key = url_sort_key(escape_url(page["url"]))
            record = _format_record(page, record_no, date)
            yield (key, page["page_id"], page["digest"], page["refers_to"]), record
            total_bytes += max(len(record), RECORD_OVERHEAD_BYTES)
            if total_bytes >= file_bytes:
                return

    column_names = ("key", "page_id", "digest", "refers_to", *MemberLocation._fields)
    schema = pa.schema(
        {
            name: pa.string() if name in ("key", "digest", "file") else pa.int64()
            for name in column_names
        }
    )
    for first_page in pages:
        rows = [
            (*metadata, *location)
            for metadata, location in write_members(
                folder, ".warc.gz", iter_file_records(first_page)
            )
        ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _build_index_lines(written_records: DataFrame, moment: datetime) -> DataFrame:
    """Build one index line per record: key, timestamp, and the record and response locations as JSON."""
    record_locations = written_records.selectExpr(
        "key",
        "refers_to",
        "named_struct('page', coalesce(refers_to, page_id), 'digest', digest) AS payload",
        "struct(file, offset, length) AS record",
    )
    responses = record_locations.where("refers_to IS NULL")
    revisits = record_locations.where("refers_to IS NOT NULL")
    referenced_responses = responses.join(
        revisits.select("payload").distinct(), "payload", "semi"
    )
    originals = materialize(
        referenced_responses.groupBy("payload").agg(F.min("record").alias("response"))
    )
    entries = skew_left_join(revisits, originals, "payload").unionByName(
        responses, allowMissingColumns=True
    )
    locations_json = F.to_json(F.struct("record", "response"))
    return entries.select(
        F.concat_ws(" ", "key", F.lit(f"{moment:%Y%m%d%H%M%S}"), locations_json).alias(
            "line"
        )
    )


def _read_by_prefixes(
    lookup_keys: DataFrame, folder: str, prefix_fn: Callable[[bytes], list[str]]
) -> DataFrame:
    @F.arrow_udf("array<string>")
    def build_prefixes(values: pa.Array) -> pa.Array:
        return pa.array(list(map(prefix_fn, values.to_pylist())), pa.list_(pa.string()))

    prefixes = lookup_keys.toDF("name").select(
        F.explode(build_prefixes("name")).alias("prefix")
    )
    # Index lines are much smaller than their records, so without a repartition only a few tasks would read.
    lines = find_lines(prefixes, f"{folder}/index").repartition(
        default_partitions(lookup_keys.sparkSession), "line"
    )
    return lines.mapInArrow(
        partial(_read_captures, f"{folder}/warc"),
        "page_id long, url string, record_type string, refers_to long, payload binary",
    )


def _read_captures(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    for line_batch in batched(lines, READ_BATCH_SIZE):
        entries = [json.loads(line.split(" ", 2)[2]) for line in line_batch]
        location_pairs = [
            (
                MemberLocation(**entry["record"]),
                MemberLocation(**entry.get("response") or entry["record"]),
            )
            for entry in entries
        ]
        locations = sorted(set(chain.from_iterable(location_pairs)))
        records = dict(
            zip(locations, map(parse_record, read_members(folder, locations)))
        )
        captures = [
            _build_capture_row(records[record_loc], records[response_loc])
            for record_loc, response_loc in location_pairs
        ]
        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)


def _build_capture_row(record: WarcRecord, response: WarcRecord) -> dict[str, Any]:
    if record.fields["WARC-Payload-Digest"] != response.fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The index leads {record.fields['WARC-Record-ID']} to another payload"
        )
    return {
        "page_id": record.page_id,
        "url": record.fields["WARC-Target-URI"],
        "record_type": record.fields["WARC-Type"],
        "refers_to": None if response is record else response.page_id,
        "payload": response.payload,
    }

"""Web archives in the WARC 1.1 format: writing captures, and assembling them from records.

A capture is stored as three records: the request, the response (or a revisit of an equal
response) and metadata. They name each other by concurrent-to identifiers, through which
:func:`assemble_captures` joins them into one nested row again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.llm.exact_dedup import mark_repeated
from tardyjet.llm.storage import join_groups, stored

_LINE = "\r\n"
_END = "\r\n\r\n"


def write_captures(
    pages: DataFrame, path: str, revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Writes ``pages(page_id, url, html)`` as gzip-compressed WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with the largest id is
    written whole; the others become revisits that refer to it. Smaller payloads are always
    written. A null ``html`` is an empty payload, and a null ``url`` an empty address. Rows that
    repeat a page id are captures of their own. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("bytes"),
        F.sha1(payload.cast("binary")).alias("digest"),
    )
    large = rows.where(F.col("bytes") >= revisit_bytes)
    # payloads are only shuffled if they may occur again and are written whole; revisits go without theirs
    marked = mark_repeated(rows, large, "digest")
    may_repeat = F.col("repeated") & (F.col("bytes") >= revisit_bytes)
    alone, maybe = (marked.where(x).drop("repeated") for x in (~may_repeat, may_repeat))
    groups = maybe.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    groups = stored(groups, "page-groups")

    def capture(page_id: str) -> Column:
        return F.concat_ws(":", "digest", F.col(page_id).cast("string")).alias("capture")

    originals = groups.select(capture("original"))
    first = mark_repeated(maybe.select("*", capture("page_id")), originals, "capture", times=1).where("repeated")
    first = first.join(originals, "capture", "left_semi").drop("capture", "repeated")
    revisits = join_groups(maybe.drop("payload"), groups.where("copies > 1"), "digest", "copies")
    revisits = revisits.where(~F.col("page_id").eqNullSafe(F.col("original"))).withColumn("payload", F.lit("")).drop("copies")
    captures = alone.unionByName(first).withColumn("original", F.lit(None).cast("long")).unionByName(revisits)
    (
        _records(captures, date)
        .write.option("lineSep", _END)  # what ends a WARC record
        .option("compression", "gzip")
        .text(path)
    )


def _records(captures: DataFrame, date: str) -> DataFrame:
    ids = captures.withColumns({f"{kind}_id": F.expr("'<urn:uuid:' || uuid() || '>'") for kind in ("request", "response", "metadata")})
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(_END),
    )
    revisit = F.col("original").isNotNull()
    host, file = (F.coalesce(F.try_parse_url("url", F.lit(part)), F.lit("")) for part in ("HOST", "FILE"))
    about = F.concat_ws(
        _LINE,
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
        F.concat(F.lit("refers-to-page-id: "), F.col("original").cast("string")),
        F.lit(""),
    )

    def record(kind: Column, name: str, block: Column, *headers: Column) -> Column:
        return F.concat(
            F.concat_ws(
                _LINE,
                F.lit("WARC/1.1"),
                F.concat(F.lit("WARC-Type: "), kind),
                F.concat(F.lit("WARC-Record-ID: "), F.col(f"{name}_id")),
                F.lit(f"WARC-Date: {date}"),
                F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
                *headers,
                F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
            ),
            F.lit(_END),
            block,
        )

    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), F.col("response_id"))
    request = F.concat(F.lit("GET "), file, F.lit(f" HTTP/1.1{_LINE}Host: "), host, F.lit(_END))
    records = F.array(
        record(F.lit("request"), "request", request, concurrent, F.lit("Content-Type: application/http;msgtype=request")),
        record(
            F.when(revisit, "revisit").otherwise("response"),
            "response",
            F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
            F.lit("Content-Type: application/http;msgtype=response"),
            F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        record(F.lit("metadata"), "metadata", about, concurrent, F.lit("Content-Type: application/warc-fields")),
    )
    return ids.select(F.explode(records).alias("value"))


_RECORD = (
    "record_id string, type string, target_uri string, concurrent_to array<string>, headers map<string,string>, "
    "fields map<string,string>, payload_bytes long, payload_digest string"
)


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the gzip-compressed WARC files in ``path``.

    Compressed files are read in order by one task each, and a record at a time is held in
    memory, so neither the size of a file nor the number of records matters. ``fields`` holds the
    lines of a metadata record. The digest is the hex SHA-1 of the payload as read; a revisit has
    no payload and tells that of the response it refers to. ``payloads`` adds ``payload``. A record
    whose length is missing or no number has an empty block, and reading goes on at the next record.
    """
    lines = spark.read.option("lineSep", _LINE).text(path).select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(_parse(payloads), _RECORD + ", payload binary" * payloads)


def _parse(payloads: bool):
    schema = pa.schema(
        [
            ("record_id", pa.string()),
            ("type", pa.string()),
            ("target_uri", pa.string()),
            ("concurrent_to", pa.list_(pa.string())),
            ("headers", pa.map_(pa.string(), pa.string())),
            ("fields", pa.map_(pa.string(), pa.string())),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
        ]
        + [("payload", pa.binary())] * payloads
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for headers, block in _split_records(line for batch in batches for line in batch.column(0).to_pylist()):
            rows.append(_record_row(headers, block, payloads))
            held += len(block) if payloads else 0
            if len(rows) == 5000 or held > 16 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _split_records(lines: Iterator[bytes]) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers and block of each record; only the stated length tells where a block ends."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        headers = []
        for line in lines:
            if not line:
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.append((name.strip().lower(), value.strip()))
        length = _length(dict(headers))
        parts, size = [], -2
        while size < length:
            part = next(lines, None)
            if part is None:
                break
            parts.append(part)
            size += len(part) + 2
        yield headers, b"\r\n".join(parts)[:length]


def _length(headers: dict[str, str]) -> int:
    stated = headers.get("content-length", "")
    return int(stated) if stated.isascii() and stated.isdigit() else 0


def _record_row(headers: list[tuple[str, str]], block: bytes, payloads: bool) -> dict:
    found = dict(headers)
    kind = found.get("warc-type", "")
    row = {
        "record_id": found.get("warc-record-id"),
        "type": kind,
        "target_uri": found.get("warc-target-uri"),
        "concurrent_to": [value for name, value in headers if name == "warc-concurrent-to"],
        "headers": list(found.items()),
    }
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
        if payloads:
            row["payload"] = payload
    elif kind == "revisit":
        row["payload_bytes"] = _length(_lines_of(block))
        row["payload_digest"] = found.get("warc-payload-digest", "").removeprefix("sha1:")
    elif kind == "metadata":
        row["fields"] = list(_lines_of(block).items())
    return row


def _lines_of(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and an array ``metadata``.

    Records belong together if one is concurrent to the other or both to a third; metadata may also name
    only the request. A capture
    without a request or metadata has null or an empty array there. Requests and metadata whose
    response is missing yield no capture. A record that was read twice counts once.
    """
    kept = stored(records, "warc-records").where("record_id is not null")
    anchors = F.explode(F.array_union(F.array("record_id"), F.col("concurrent_to")))
    row = F.struct(*records.columns)
    is_response = F.col("type").isin("response", "revisit")
    ends = kept.where(is_response).select(F.col("record_id").alias("capture_id"), anchors.alias("anchor"))
    small = F.struct("record_id", "type", "target_uri", "fields")
    others = kept.where(F.col("type").isin("request", "metadata")).select(small.alias("record"), anchors.alias("anchor"))
    # what names only the request belongs to the response that the request names
    named = kept.where("type = 'request'").select(F.col("record_id").alias("anchor"), F.explode("concurrent_to").alias("further"))
    through = others.where("record.type = 'metadata'").join(named, "anchor").select("record", F.col("further").alias("anchor"))
    others = others.unionByName(through)
    is_request = F.col("record.type") == "request"
    joined = (
        ends.join(others, "anchor")
        .groupBy("capture_id", F.col("record.record_id").alias("record_id"))
        .agg(F.any_value("record").alias("record"))
        .groupBy("capture_id")
        .agg(
            F.min_by(F.when(is_request, F.col("record")), F.when(is_request, F.col("record_id"))).alias("request"),
            F.collect_list(F.when(~is_request, F.col("record"))).alias("metadata"),
        )
    )
    responses = kept.where(is_response).groupBy(F.col("record_id").alias("capture_id")).agg(F.any_value(row).alias("response"))
    return responses.join(joined, "capture_id", "left").select(
        "capture_id", "response", "request", F.coalesce("metadata", F.array()).alias("metadata")
    )

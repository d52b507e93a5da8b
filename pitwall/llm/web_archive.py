"""Web archives (WARC 1.1): write pages, read records, assemble captures.

Writing and reading go through Spark's text source, so archives may lie in any
storage that Spark reaches, and a failed task leaves no partial file. Each
capture becomes a request, a response and a metadata record. A payload that
another page already holds is stored once: the other pages get a short revisit
record that names it. Files are compressed, and each holds one task's records.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import stored_side

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED_BYTES = 1000
_LINE = "\r\n"
_RECORD_END = _LINE * 2
_NEXT_RECORD = _RECORD_END + "WARC/1."
_RECORDS = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_bytes long, payload_digest string, fields map<string,string>, complete boolean, payload binary"
)


def _record(kind: str, record_id: Column, date: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record as text. Headers whose value is null are left out."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.concat(F.lit("WARC-Date: "), date), *[F.concat(F.lit(f"{k}: "), v) for k, v in headers.items()],
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_LINE, *lines), F.lit(_RECORD_END), block)


def write_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive folder with one capture per page.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the largest
    id is stored and the others refer to it. A null body is an empty payload, a
    null URL is left out, and control characters in URLs are dropped. Rows that
    repeat id, URL and body are one capture. An empty table gives an archive
    without records. Other columns are ignored.
    """
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"), F.regexp_replace(
        F.col(url_col), r"[\x00-\x20\x7F]", "").alias("url"), body.alias("body")).withColumn("digest", F.sha1("body"))
    unique = F.md5(F.concat_ws("|", F.coalesce("name", F.lit("")), F.coalesce("url", F.lit("")), "digest"))
    uuid = lambda kind: F.regexp_replace(
        F.md5(F.concat(F.lit(kind), "unique")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    # Short payloads meet nothing, so they may go anywhere.
    shared = F.when(F.length("body") >= LEAST_SHARED_BYTES, F.col("digest")).otherwise(F.col("unique"))
    rows = rows.withColumn("unique", unique).withColumns({"response": uuid("response"), "shared": shared})
    # Payloads that several pages hold are found without their bodies and stored as a table of their own. Pages
    # then meet it in a plain join, so those with one common payload are dealt to several tasks, or to none by key at all.
    repeated = rows.groupBy("shared").agg(F.max(F.struct("id", "response")).alias("stored"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(stored_side(repeated.where("n > 1").select("shared", "stored"), "archive-repeated"), "shared", "left")
    again = F.col("stored").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored.id"))
    host = F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1)
    target = F.regexp_extract("url", r"^[^:]*://[^/?#]*([^#]*)", 1)
    target = F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target))
    common = {"WARC-Target-URI": F.col("url")}
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=UTF-8{_LINE}Content-Length: "),
                      F.length("body").cast("string"), F.lit(_RECORD_END))
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    http = lambda kind: {"Content-Type": F.lit(f"application/http; msgtype={kind}")}
    when = F.lit(date)
    response = F.when(again, _record("revisit", F.col("response"), when, {
        **common, **digest, **http("response"), "WARC-Refers-To": F.col("stored.response"),
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}, answer)).otherwise(
        _record("response", F.col("response"), when, {**common, **digest, **http("response")},
                F.concat(answer, F.col("body").cast("string"))))
    beside = {**common, "WARC-Concurrent-To": F.col("response")}
    request = _record("request", uuid("request"), when, {**beside, **http("request")}, F.concat(
        F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{_LINE}Host: "), F.coalesce(host, F.lit("")), F.lit(_RECORD_END)))
    notes = _record("metadata", uuid("metadata"), when, {**beside, "Content-Type": F.lit("application/warc-fields")},
                    F.concat(F.lit("page-id: "), F.coalesce("name", F.lit("")), F.lit(_LINE)))
    rows.select(F.explode(F.array(request, response, notes)).alias("value")).write.option(
        "lineSep", _RECORD_END).option("compression", "gzip").text(path)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n") if b":" in line)
    return {k.strip().decode("utf-8", "replace").lower(): v.strip().decode("utf-8", "replace") for k, v in pairs}


def _parse(record: bytes, with_payload: bool) -> dict:
    """Columns of one record, from its version number on."""
    top, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(top)
    size = int(headers.get("content-length") or 0)
    block = rest[:size]
    kind = headers.get("warc-type", "")
    payload, fields = block, {}
    if headers.get("content-type", "").startswith("application/http"):
        first, _, payload = block.partition(b"\r\n\r\n")
        fields = _headers(first)
    elif headers.get("content-type", "").startswith("application/warc-fields"):
        fields = _headers(block)
    return {
        "type": kind, "record_id": headers.get("warc-record-id"), "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
        "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "fields": list(fields.items()),
        "complete": len(rest) >= size, "payload": payload if with_payload else None,
    }


def _stated_end(record: bytes) -> int:
    """Where a record's block ends by its headers."""
    top = record.find(_RECORD_END.encode())
    start = top + len(_RECORD_END) if top >= 0 else len(record)
    return start + int(_headers(record[:start]).get("content-length") or 0)


def _records(schema: pa.Schema, with_payload: bool):
    separator = _NEXT_RECORD.encode()

    def read(batches):
        # A payload may hold the text that separates records, so a record is whole only at its stated length.
        # The text source can also miss a separator where a read buffer ends; a piece then holds several records.
        file, pending, end = None, b"", 0
        for batch in batches:
            out = []
            for path, part in zip(batch.column("file"), batch.column("value")):
                path, part = path.as_py(), part.as_py()
                if path == file and len(pending) < end:
                    pending += separator + part
                else:
                    if pending:
                        out.append(_parse(pending, with_payload))
                    pending = part if path == file else part.removeprefix(b"WARC/1.")
                    file = path
                end = _stated_end(pending)
                while (found := pending.find(separator, end)) >= 0:
                    out.append(_parse(pending[:found], with_payload))
                    pending = pending[found + len(separator):]
                    end = _stated_end(pending)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if pending:
            yield pa.RecordBatch.from_pylist([_parse(pending, with_payload)], schema=schema)

    return read


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of a folder of gzip archives, one row each.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) are taken from
    the payload itself, without its HTTP headers, whose values are in ``fields``
    by lower-case name. ``complete`` is false for a record cut short at the end
    of its file. An archive without records gives an empty table.
    """
    text = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.bool_(), pa.binary()]
    names = [part.split()[0] for part in _RECORDS.split(", ")]
    lines = spark.read.schema("value string").option("lineSep", _NEXT_RECORD).text(path)
    parts = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    return parts.mapInArrow(_records(pa.schema(list(zip(names, text))), with_payload), _RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with ``response``, ``request`` and ``metadata`` structs.

    Records belong together when one names the other in its concurrent-to
    header: a request or metadata record the response, the response one of them,
    or a metadata record the request. ``response`` may be a revisit. Records
    that lead to no response make a capture with a null response. Of repeated
    records of one kind in a capture, one is taken. ``capture_id`` is the response's id.
    """
    answer = F.col("type").isin("response", "revisit", "resource")
    responses = records.where(answer & F.col("record_id").isNotNull()).dropDuplicates(["record_id"])
    others = records.where(~answer).drop("payload")
    known = responses.select(F.explode(F.array("record_id", "concurrent_to")).alias("key"), F.col("record_id").alias("capture"))
    known = known.where("key is not null").groupBy("key").agg(F.min("capture").alias("capture"))
    keys = others.select("record_id", F.explode(F.array("concurrent_to", "record_id")).alias("key"))
    direct = keys.join(known, "key").groupBy("record_id").agg(F.min("capture").alias("direct"))
    placed = others.join(direct, "record_id", "left")
    through = direct.select(F.col("record_id").alias("concurrent_to"), F.col("direct").alias("through"))
    placed = placed.join(through, "concurrent_to", "left").withColumn(
        "capture_id", F.coalesce("direct", "through", "concurrent_to", "record_id"))
    columns = [c for c in others.columns if c != "type"]
    pick = lambda kind: F.any_value(F.when(F.col("type") == kind, F.struct(*columns)), True).alias(kind)
    beside = placed.groupBy("capture_id").agg(pick("request"), pick("metadata"))
    main = responses.select(F.col("record_id").alias("capture_id"), F.struct(*responses.columns).alias("response"))
    return main.join(beside, "capture_id", "full")


def stored_payloads(captures: DataFrame) -> DataFrame:
    """Add ``full``: id, size, digest and metadata of the response that holds each capture's payload."""
    held = captures.where("response.type <> 'revisit'").select(F.col("capture_id").alias("held_by"), F.struct(
        F.col("capture_id"), F.col("response.payload_bytes"), F.col("response.payload_digest"), F.col("metadata")).alias("full"))
    owner = F.when(F.col("response.type") == "revisit", F.col("response.refers_to")).otherwise(F.col("capture_id"))
    return captures.withColumn("held_by", owner).join(held, "held_by", "left").drop("held_by")

"""Web pages as WARC archives: writing, normalising monolithic gzip files, and reading single records.

* ``write_archives`` writes one record per page with Spark's text writer, so an
  archive is one gzip stream over many records. Pages whose payload equals that of an
  earlier page become revisit records without payload.
* ``normalise`` turns such archives into ones that can be read at any record. Every
  file is inflated once, as a stream; each record is compressed as a gzip
  member of its own; and a sidecar index next to the archive lists where each one starts.
* ``read_records`` reads records through the index, each by its own byte range.

Archives are read through Spark and written through the file system their address names,
so they may lie in any shared store. A task writes under a name of its own and renames the file when it
is complete: a task that is run again leaves the same archive.

Defined cases: a null page has an empty payload; rows of equal id and payload are all
responses; an empty table gives no archive and no records.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.sizing import few
from panelspark.session import ensure_checkpoint_dir

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 50_000
LEVEL = 6
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, position long, length long, record_id string, record_type string"


def _file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    return fs.FileSystem.from_uri("file://" + address.removeprefix("file:") if address.startswith("file:/")
                                  and not address.startswith("file://") else address)


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``id, refers_to`` of the pages whose payload equals that of a page with a smaller id."""
    payloads = (pages.select("id", F.coalesce("payload", F.lit("")).alias("payload")).where(F.octet_length("payload") >= least_bytes)
                .select("id", F.sha2("payload", 256).alias("digest")))
    first = payloads.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return payloads.join(first, "digest").where("id <> refers_to").select("id", "refers_to").distinct()


def _record(again: Column) -> Column:
    """The record of ``id, url, payload``, up to but without the two line breaks that end it."""

    def header(name: str, value: Column | str) -> Column:
        value = F.lit(value) if isinstance(value, str) else value
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def name_of(doc_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), doc_id.cast("string"), F.lit(">"))

    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))
    block = F.when(again.isNull(), F.concat(http, "payload")).otherwise(http)
    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(again.isNull(), "response").otherwise("revisit")),
        header("WARC-Record-ID", F.coalesce(name_of(F.col("id")), F.lit("<urn:page:>"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))),
        header("WARC-Profile", F.when(again.isNotNull(), PROFILE)), header("WARC-Refers-To", name_of(again)),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record per page into gzip archives under the new ``folder``."""
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    again = revisits(pages, least_bytes).checkpoint()
    (pages.join(few(again), "id", "left").select(_record(F.col("refers_to")).alias("value"))
     .write.option("compression", "gzip").option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated archive that comes in chunks: headers and whole record."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        at = 0
        while (gap := held.find(b"\r\n\r\n", at)) >= 0:
            headers = _headers(bytes(held[at:gap]))
            stop = gap + 4 + int(headers["content-length"]) + 4
            if stop > len(held):
                break
            yield headers, bytes(held[at:stop])
            at = stop
        del held[:at]
    if held:
        raise ValueError(f"the archive ends inside a record ({len(held)} bytes left)")


def normalise(spark: SparkSession, archives: str, folder: str, level: int = LEVEL) -> DataFrame:
    """Rewrite gzip ``archives`` (a path or pattern) under ``folder`` with one member per record; returns the index.

    A sidecar ``.index`` beside each archive holds a line per record: position, length, type and id.
    """
    ensure_checkpoint_dir(spark)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (batch.column(0).cast(pa.binary()).to_pylist() for batch in batches)
        records = split_records(b"\n".join(x) + b"\n" for x in lines if x)
        first = next(records, None)
        if first is None:
            return
        task = TaskContext.get()
        store, root = _file_system(folder)
        store.create_dir(root)
        name = f"part-{task.partitionId():06d}.warc.gz"
        own, index, position = f"{root}/.{name}-{task.taskAttemptId()}", [], 0
        with store.open_output_stream(own, compression=None) as out:
            while first is not None:
                headers, record = first
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                index.append((f"{folder}/{name}", position, len(member), headers["warc-record-id"], headers["warc-type"]))
                position += len(member)
                first = next(records, None)
        with store.open_output_stream(f"{own}.index", compression=None) as out:
            out.write("".join(f"{at} {size} {kind} {name}\n" for _, at, size, name, kind in index).encode())
        store.move(own, f"{root}/{name}")
        store.move(f"{own}.index", f"{root}/{name}.index")
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*index)],
                                         ["archive", "position", "length", "record_id", "record_type"])

    # A gzip file is one partition, whose lines come in order; joined again they are the inflated stream.
    return spark.read.option("lineSep", "\n").text(archives).mapInArrow(rewrite, INDEX).checkpoint()


def read_records(index: DataFrame, payloads: bool = False) -> DataFrame:
    """Read each indexed record by its byte range.

    Gives ``record_id, record_type, refers_to, payload_bytes, payload_digest`` and, on request, the
    ``payload`` itself. A revisit tells size and digest of the payload that it leaves out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = []
            for archive, at, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != opened:
                    store, path = _file_system(archive)
                    opened, source = archive, store.open_input_file(path)
                source.seek(at)
                headers, record = next(split_records(iter([zlib.decompress(source.read(size), 31)])))
                block = record[record.index(b"\r\n\r\n") + 4:-4]
                http, _, payload = block.partition(b"\r\n\r\n")
                if headers["warc-type"] == "revisit":
                    told = int(_headers(http)["content-length"]), headers["warc-payload-digest"].removeprefix("sha256:")
                    payload = None
                else:
                    told = len(payload), hashlib.sha256(payload).hexdigest()
                rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), *told,
                             payload if payloads else None))
            kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()][:5 + payloads]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"][:5 + payloads]
    types = ["string", "string", "string", "long", "string", "binary"]
    return index.mapInArrow(read, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def page_id(name: Column) -> Column:
    """The page id in a record's name; null where it has none."""
    return F.nullif(F.regexp_extract(name, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")

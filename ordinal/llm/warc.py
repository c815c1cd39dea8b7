"""Indexed web archives (WARC): filter the index, then fetch only the matching byte ranges.

Writing returns the `file`, `offset`, `length`, `url` and `payload_digest` of every record. Reading sorts the selected
records by file and offset, and coalesces nearby records into a few large range reads. Each record is a separate gzip
member, so any task can read any part of any file.

Tasks open files through PyArrow, so the files must be on a shared mount, HDFS or an object store that it supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from io import BufferedReader
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordinal.functions.sql import named_columns, quote_all
from ordinal.llm.batches import SLICE_BYTES, iter_batch_slices, unique_column_name
from ordinal.llm.warc_records import (
    DAMAGED,
    RESPONSE,
    REVISIT,
    decode_record,
    encode_record,
    scan_records,
)
from ordinal.operators.aggregates import Max, Previous
from ordinal.operators.scan import Scan, extend_scan
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.sizing import MAX_TASKS, shuffle_partitions
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import (
    glob_paths,
    materialize,
    materialize_with,
    qualify_path,
)

_HEADER_SCHEMA = "record_id string, record_type string, page_id bigint, url string, payload_digest string, original_id string"
INDEX_SCHEMA = f"file string, offset bigint, length bigint, {_HEADER_SCHEMA}"
RECORD_SCHEMA = f"{_HEADER_SCHEMA}, refers_to bigint, date string, payload binary"

_SPLIT_SCHEMA = "file string, start bigint, stop bigint, size bigint"
_BYTES_PER_TASK = 1 << 27
_ROW_OVERHEAD_BYTES = 512


def write_warc(
    pages: DataFrame,
    output: str,
    date: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each row's `html` as UTF-8 to `output/records` with capture time `date`, and return the `output/index` table.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` becomes a response
    and the rest become revisits of it. Null ids sort last, and `url` breaks ties. Duplicate rows each get a record.
    A null `html` is written as empty. A `url` that is null or invalid in a header still round-trips. A task needs memory
    of about five times its largest page. Empty input gives an empty index, and extra columns are ignored.

    Each file is renamed to its content digest only once it is complete, so task retries do not create duplicates.
    Archives are immutable: the write fails if `output` already has an index.
    """
    if date.tzinfo is None:
        raise ValueError("the date needs a time zone")
    timestamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads_df = pages.selectExpr(
        "binary(coalesce(html, '')) AS payload", "bigint(page_id) AS page_id", "url"
    )
    payloads_df = payloads_df.select(
        "*",
        *named_columns(
            payload_bytes="length(payload)", payload_digest="sha2(payload, 256)"
        ),
    )
    write_partition = partial(
        _write_files,
        qualify_path(pages.sparkSession, f"{output}/records"),
        timestamp,
        file_bytes,
    )
    _map_rows(
        _plan_records(payloads_df, timestamp, min_revisit_bytes),
        INDEX_SCHEMA,
        write_partition,
    ).write.parquet(f"{output}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{output}/index")


def index_warc(
    spark: SparkSession,
    pattern: str,
    allow_damage: bool = False,
    split_bytes: int = _BYTES_PER_TASK,
) -> DataFrame:
    """Build an index of the `.warc.gz` files matching a glob pattern, reading each file once.

    Files are scanned in splits of `split_bytes`, so skewed file sizes are not a problem. The split size affects
    parallelism only, not the result. A record nested in another record's payload is not indexed.

    Corrupt bytes raise an error that reports their location. With `allow_damage`, each corrupt range instead becomes
    a row with `record_type` "damaged", and the surrounding records remain readable. The index is materialized,
    so querying it never rescans the files. If no files match or all are empty, the index is empty.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be at least 1, not {split_bytes}")
    files_df = spark.createDataFrame(
        [(path,) for path in glob_paths(spark, pattern)], "file string"
    )
    splits_df = _map_rows(files_df, _SPLIT_SCHEMA, partial(_split_files, split_bytes))
    splits_df, stats = materialize_with(
        splits_df, n_bytes="coalesce(sum(stop - start), 0)"
    )
    n_tasks = max(
        shuffle_partitions(spark),
        min(MAX_TASKS, ceil(stats["n_bytes"] / _BYTES_PER_TASK)),
    )
    index = materialize(
        _reconcile_index_entries(
            materialize(
                _map_rows(splits_df.repartition(n_tasks), INDEX_SCHEMA, _index_splits)
            )
        )
    )
    if not allow_damage and (
        gap := index.where(f"record_type = '{DAMAGED}'")
        .orderBy("file", "offset")
        .first()
    ):
        raise ValueError(
            f"{gap.length} damaged bytes at byte {gap.offset} of {gap.file}"
        )
    return index


def read_records(
    index: DataFrame, max_gap: int = 1 << 16, max_read: int = 1 << 22
) -> DataFrame:
    """Read the records referenced by the given index rows, using `RECORD_SCHEMA`. Revisits have a null `payload`.

    Records at most `max_gap` bytes apart are coalesced into reads of up to `max_read` bytes; larger ones are read alone.
    A corrupt record, or one whose digest does not match the index, fails the job with an error reporting its location.
    """
    ranges_df = index.select("file", "offset", "length", "payload_digest")
    n_bytes = ranges_df.selectExpr("coalesce(sum(length), 0)").first()[0]
    n_tasks = max(
        shuffle_partitions(index.sparkSession), ceil(n_bytes / _BYTES_PER_TASK)
    )
    partitioned_df = ranges_df.repartition(
        n_tasks, "file", expr(f"offset div {max_read}")
    )
    return _map_rows(
        partitioned_df.sortWithinPartitions("file", "offset"),
        RECORD_SCHEMA,
        partial(_read_ranges, max_gap, max_read),
    )


def read_pages(index: DataFrame, where: str | Column = "true") -> DataFrame:
    """Read the responses and revisits whose index rows match `where`, each with its full `payload`."""
    responses_df, revisits_df = (
        index.where(where).where(f"record_type = '{record_type}'")
        for record_type in (RESPONSE, REVISIT)
    )
    originals_df = index.join(
        revisits_df.selectExpr("original_id AS record_id").distinct(),
        "record_id",
        "semi",
    )
    resolved_df = resolve_revisits(
        materialize(read_records(revisits_df)), read_records(originals_df), ["payload"]
    )
    return read_records(responses_df).unionByName(resolved_df)


def resolve_revisits(
    records: DataFrame, originals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Populate each revisit's `columns` from the response it refers to in `originals`, or with nulls if none matches."""
    is_revisit = f"record_type <=> '{REVISIT}'"
    original_col = unique_column_name(records, "original")
    lookup_df = originals.where(f"record_type = '{RESPONSE}'").select(
        "record_id", struct(*quote_all(columns))
    )
    revisits_df = lookup_join(
        records.where(is_revisit),
        lookup_df.toDF("original_id", original_col),
        ["original_id"],
        "left",
    )
    resolved_df = revisits_df.withColumns(
        {name: col(original_col)[name] for name in columns}
    ).drop(original_col)
    return records.where(f"NOT ({is_revisit})").unionByName(resolved_df)


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's index rows, which must be sorted by `offset`, so that each group needs a single range read."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _plan_records(
    payloads_df: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    """Add a `record_id` to each page and an `original` to each revisit. A task shuffles at most one copy of a payload."""

    def record_id_expr(*extra_cols: str) -> str:
        id_fields = ", ".join(
            [f"'{date}'", "page_id", "url", "payload_digest", *extra_cols]
        )
        uuid_regex_args = (
            "'^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>'"
        )
        return f"regexp_replace(sha2(to_json(struct({id_fields})), 256), {uuid_regex_args}) AS record_id"

    is_small = f"payload_bytes < {min_revisit_bytes}"
    staged_df = payloads_df.withColumn(
        "payload", expr(f"if({is_small}, payload, NULL)")
    )
    staged_df = materialize(staged_df.withColumn("row", monotonically_increasing_id()))
    small_df = staged_df.where(is_small).selectExpr("*", record_id_expr("row"))

    rank_expr = "row_number() OVER (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, url NULLS FIRST) AS place"
    responses_df = (
        payloads_df.where(f"NOT {is_small}")
        .selectExpr("*", rank_expr)
        .where("place = 1")
        .selectExpr("*", record_id_expr())
    )

    large_df = staged_df.where(f"NOT {is_small}")
    originals_df = (
        large_df.groupBy("payload_digest")
        .agg(
            *named_columns(
                first="min(struct(page_id IS NULL AS nameless, page_id, url, row))",
                n_copies="count(1)",
            )
        )
        .where("n_copies > 1")
        .select("payload_digest", "first.*")
        .selectExpr(
            "payload_digest",
            f"struct(page_id, url, row, {record_id_expr()}) AS original",
        )
    )
    revisits_df = lookup_join(large_df, originals_df, ["payload_digest"]).where(
        "row != original.row"
    )
    revisits_df = revisits_df.sortWithinPartitions("row").selectExpr(
        "*", record_id_expr("row")
    )
    records_df = responses_df.unionByName(
        small_df, allowMissingColumns=True
    ).unionByName(revisits_df, allowMissingColumns=True)
    return records_df.drop("place", "row")


def _write_files(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    for first_page in pages:
        file_system.create_dir(path)
        temp_path, content_hash, entries = (
            f"{path}/.{uuid.uuid4().hex}.open",
            sha256(),
            [],
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            for page in chain([first_page], pages):
                member, original = encode_record(page, date), page.pop("original")
                page.update(
                    offset=stream.tell(),
                    length=len(member),
                    payload=None,
                    record_type=RESPONSE,
                )
                if original:
                    page.update(record_type=REVISIT, original_id=original["record_id"])
                entries.append(page)
                stream.write(member)
                content_hash.update(member)
                # Index rows are buffered until the file name is known, so cap their count as well as the file size.
                if (
                    stream.tell() >= file_bytes
                    or len(entries) * _ROW_OVERHEAD_BYTES >= _BYTES_PER_TASK
                ):
                    break
        file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
        file_system.move(temp_path, f"{path}/{file_name}")
        yield from (entry | {"file": f"{folder}/{file_name}"} for entry in entries)


def _split_files(split_bytes: int, files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        file_system, path = _resolve_filesystem(file["file"])
        size = file_system.get_file_info(path).size
        for start in range(0, size, split_bytes):
            yield file | {
                "start": start,
                "stop": min(start + split_bytes, size),
                "size": size,
            }


def _index_splits(splits: Iterator[dict]) -> Iterator[dict]:
    """Yield the records that start in each split, plus a zero-length sentinel entry at the end of each file."""
    for split in splits:
        file_system, path = _resolve_filesystem(split["file"])
        with file_system.open_input_file(path) as source, BufferedReader(
            source, SLICE_BYTES
        ) as reader:
            yield from (
                entry | split
                for entry in scan_records(reader, split["start"], split["stop"])
            )
        if split["stop"] == split["size"]:
            yield split | {"offset": split["size"], "length": 0}


def _reconcile_index_entries(entries_df: DataFrame) -> DataFrame:
    """Drop nested entries and mark gaps as damaged by comparing each offset with the maximum end offset before it."""
    ranges = plan_ranges(entries_df, "offset", ["file"])
    running_max_df = Scan(entries_df, ranges, reach=Max("offset + length")).apply(
        ranges.distribute(entries_df)
    )
    coverage_df = extend_scan(running_max_df, ranges, covered=Previous("reach")).fillna(
        {"covered": 0}
    )
    gap_cols = named_columns(
        offset="covered", length="offset - covered", record_type=f"'{DAMAGED}'"
    )
    records_df = coverage_df.where("offset >= covered AND length > 0").select(
        entries_df.columns
    )
    return records_df.unionByName(
        coverage_df.where("offset > covered").select("file", *gap_cols),
        allowMissingColumns=True,
    )


def _read_ranges(
    max_gap: int, max_read: int, entries: Iterator[dict]
) -> Iterator[dict]:
    for file, file_entries in groupby(entries, itemgetter("file")):
        file_system, path = _resolve_filesystem(file)
        with file_system.open_input_file(path) as source:
            for group in coalesce_ranges(file_entries, max_gap, max_read):
                start = group[0]["offset"]
                buffer = memoryview(
                    source.read_at(_end_offset(group[-1]) - start, start)
                )
                yield from (
                    _decode_and_validate(
                        entry,
                        buffer[entry["offset"] - start : _end_offset(entry) - start],
                    )
                    for entry in group
                )


def _decode_and_validate(entry: dict, member: memoryview) -> dict[str, Any]:
    try:
        record = decode_record(member)
        if record["payload_digest"] != entry["payload_digest"]:
            raise ValueError("its digest is not that of the index")
    except ValueError as error:
        raise ValueError(
            f"bad record at byte {entry['offset']} of {entry['file']}: {error}"
        ) from error
    return record


def _map_rows(
    df: DataFrame, schema: str, transform: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    """Stream each partition's rows through `transform`, buffering about `SLICE_BYTES` each of input and output."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in transform(
            row
            for part in iter_batch_slices(batches)
            for row in pa.record_batch(part, column_names).to_pylist()
        ):
            buffered_rows.append(row)
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]

import gzip
import random
import uuid
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ordinal.llm import queries
from ordinal.llm.warc import (
    coalesce_ranges,
    index_warc,
    read_pages,
    read_records,
    write_warc,
)
from ordinal.llm.warc_records import encode_record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    long_text,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
DATE = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


@pytest.fixture(scope="module")
def pages():
    """Synthetic pages with duplicates on both sides of the size threshold, edge-case URLs and a WARC-like payload."""
    rng = random.Random(0)
    shared_html = generate_prose(rng, 80)
    htmls = [
        *(generate_prose(rng, 50) for _ in range(30)),
        *EDGE_CASE_TEXTS,
        long_text(),
        *[shared_html] * 20,
    ]
    htmls += [
        *["é" * 50, "x" * 99] * 2,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    rows = [(n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)]
    urls = [
        None,
        "",
        "about:blank",
        "http://example.com/a b%20é",
        "http://example.com/\r\nWARC-Type: revisit",
    ]
    rows += [(100 + n, url, shared_html) for n, url in enumerate(urls)]
    return rows + [
        (None, None, shared_html),
        (None, "u", "y" * 100),
        *[(200, "twice", "z" * 100), (201, "twice", "")] * 2,
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages_df = with_clashing_columns(
        table(spark, pages, PAGE_SCHEMA), "payload", "original", "place"
    )
    return archive_dir, write_warc(pages_df, str(archive_dir), DATE, file_bytes=4_000)


def count_page_records(records):
    return Counter(
        (row.page_id, row.url, bytes(row.payload).decode()) for row in records.collect()
    )


def make_warc_member(page_id, payload):
    page = {
        "page_id": page_id,
        "url": "u",
        "record_id": f"<{page_id}>",
        "original": None,
        "payload": payload,
    }
    return encode_record(
        page | {"payload_bytes": len(payload), "payload_digest": ""}, "2024"
    )


def test_round_trip_preserves_all_pages(pages, archive, scalable_plans):
    assert count_page_records(read_pages(archive[1])) == Counter(
        (n, url, html or "") for n, url, html in pages
    )


def test_filtered_read_resolves_revisit_to_original_payload(pages, archive):
    expected = Counter(page for page in pages if page[0] in (3, 4, 103))
    assert (
        count_page_records(read_pages(archive[1], "page_id IN (3, 4, 103)")) == expected
    )


def test_deduplicates_large_payloads_keeping_lowest_id_as_response(pages, archive):
    expected, first_page_ids = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        is_revisit = html in first_page_ids and len((html or "").encode()) >= 100
        expected.append(
            (page_id, "revisit", first_page_ids[html])
            if is_revisit
            else (page_id, "response", None)
        )
        first_page_ids.setdefault(html, page_id)
    records = read_records(archive[1], max_gap=0, max_read=1_000)
    assert_rows_equal(records.select("page_id", "record_type", "refers_to"), expected)


def test_index_covers_files_with_contiguous_valid_records(archive):
    archive_dir, index = archive
    entries = index.orderBy("offset").collect()
    assert len({uuid.UUID(entry.record_id.strip("<>")) for entry in entries}) == len(
        entries
    )
    assert {Path(entry.file).name for entry in entries} == {
        path.name for path in (archive_dir / "records").iterdir()
    }
    for path in (archive_dir / "records").iterdir():
        content, end = path.read_bytes(), 0
        for entry in (entry for entry in entries if entry.file.endswith(path.name)):
            assert entry.offset == end
            end += entry.length
            header, body = gzip.decompress(content[entry.offset : end]).split(
                b"\r\n\r\n", 1
            )
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Type"]) == ("WARC/1.1", entry.record_type)
            assert (
                fields["WARC-Date"] == "2024-05-06T07:08:09Z"
                and int(fields["Content-Length"]) == len(body) - 4
            )
            assert (
                fields["WARC-Block-Digest"] == f"sha256:{sha256(body[:-4]).hexdigest()}"
            )
        assert end == len(content)


@pytest.mark.parametrize("split_bytes", [1 << 27, 333])
def test_index_rebuilt_from_files_matches_original(
    spark, archive, scalable_plans, split_bytes
):
    archive_dir, index = archive
    assert_rows_equal(
        index_warc(spark, f"{archive_dir}/records/*.warc.gz", split_bytes=split_bytes),
        index.collect(),
    )


@pytest.mark.parametrize("split_bytes", [1 << 27, 9_001])
def test_scan_recovers_all_valid_records_from_corrupt_files(
    spark, tmp_path, split_bytes
):
    rng, files = random.Random(1), {}
    for name in range(60):
        content, valid_records = b"", []
        for page_id in range(8):
            payload = b"\x1f\x8b\x08" + rng.randbytes(rng.choice([0, 500, 70_000]))
            member = make_warc_member(page_id, payload)
            pos = rng.randrange(10, len(member) - 20)
            # Deliberately corrupted: truncated at either end, overwritten, or a gzip member that is not a WARC record.
            corrupted = [
                member[:pos],
                member[pos:],
                member[:pos] + b"damage" + member[pos + 6 :],
                gzip.compress(b"x"),
            ]
            if rng.random() < 0.6:
                valid_records.append(
                    (page_id, len(content), sha256(payload).hexdigest())
                )
                content += member
            else:
                content += rng.choice(corrupted)
        files[f"/{name}.warc.gz"] = valid_records, (
            tmp_path / f"{name}.warc.gz"
        ).write_bytes(content)

    index = (
        index_warc(spark, f"{tmp_path}/*.warc.gz", True, split_bytes)
        .orderBy("offset")
        .collect()
    )
    for name, (valid_records, size) in files.items():
        entries = [entry for entry in index if entry.file.endswith(name)]
        records = (entry for entry in entries if entry.record_type != "damaged")
        assert [
            (entry.page_id, entry.offset, entry.payload_digest) for entry in records
        ] == valid_records
        ends = [*accumulate((entry.length for entry in entries), initial=0)]
        assert ends == [*(entry.offset for entry in entries), size]


def test_split_can_start_at_any_byte_including_inside_nested_archive(
    spark, tiny_tasks, tmp_path
):
    inner_archive = b"".join(make_warc_member(100 + n, b"inner") for n in range(25))
    outer_member = gzip.compress(
        gzip.decompress(make_warc_member(1, inner_archive)), compresslevel=0
    )
    assert inner_archive in outer_member
    members = [
        make_warc_member(0, b"first"),
        outer_member,
        make_warc_member(2, b"last"),
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    index = index_warc(spark, f"{tmp_path}/*.warc.gz", split_bytes=1).select(
        "page_id", "offset", "length"
    )
    assert_rows_equal(
        index,
        zip(range(3), accumulate(map(len, members), initial=0), map(len, members)),
    )


def test_no_input_files_returns_empty_index(spark, tmp_path):
    assert index_warc(spark, f"{tmp_path}/*.warc.gz").collect() == []


def test_corrupt_file_raises_with_path_unless_damage_is_allowed(
    spark, pages, archive, tmp_path
):
    entries = archive[1].where("page_id < 4").orderBy("page_id").collect()
    members = [
        Path(entry.file.removeprefix("file:")).read_bytes()[entry.offset :][
            : entry.length
        ]
        for entry in entries
    ]
    # Deliberately corrupted for the test.
    members[1], members[3] = members[1][:50], members[3][:-1]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    offsets = [*accumulate(map(len, members), initial=0)]

    with pytest.raises(
        Exception, match=f"50 damaged bytes at byte {offsets[1]} of .*cut.warc.gz"
    ):
        index_warc(spark, f"{tmp_path}/*.warc.gz")
    index = index_warc(spark, f"{tmp_path}/*.warc.gz", allow_damage=True)
    damaged_df = index.where("record_type = 'damaged'").select("offset", "length")
    assert_rows_equal(damaged_df, [(offsets[n], len(members[n])) for n in (1, 3)])
    assert count_page_records(read_pages(index)) == Counter([pages[0], pages[2]])


def test_coalesces_nearby_ranges_up_to_max_read():
    spans = [
        (0, 10),
        (10, 10),
        (25, 5),
        (36, 4),
        (40, 200),
        (240, 30),
        (270, 20),
        (290, 1),
    ]
    groups = coalesce_ranges(
        ({"offset": offset, "length": length} for offset, length in spans),
        max_gap=5,
        max_read=50,
    )
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [36],
        [40],
        [240, 270],
        [290],
    ]


def test_file_names_are_deterministic_and_corruption_is_isolated_per_record(
    spark, pages, tmp_path
):
    pages_df = table(spark, pages[:6], PAGE_SCHEMA)
    first_index, index = (
        write_warc(pages_df, str(tmp_path / name), DATE) for name in ("first", "second")
    )
    assert {Path(entry.file).name for entry in index.collect()} == {
        Path(old.file).name for old in first_index.collect()
    }
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, str(tmp_path / "first"), DATE)

    # Deliberately corrupted for the test.
    corrupt_entry = index.where("page_id = 2").first()
    with open(corrupt_entry.file.removeprefix("file:"), "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage")
    assert count_page_records(read_records(index.where("page_id != 2"))) == Counter(
        pages[:2] + pages[3:6]
    )
    with pytest.raises(Exception, match=f"bad record at byte {corrupt_entry.offset}"):
        read_records(index).collect()
    with pytest.raises(Exception, match="not that of the index"):
        read_records(
            index.where("page_id = 3").withColumn("payload_digest", lit("other"))
        ).collect()


def test_empty_table_returns_empty_index(spark, tmp_path):
    assert (
        read_pages(
            write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path), DATE)
        ).collect()
        == []
    )


def test_query_matches_sql(spark, dataset, pages, tmp_path, scalable_plans):
    pages_df = spark.read.parquet(f"{dataset}/pages.parquet")
    pages_df.union(table(spark, pages, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tmp_path)),
        queries.WARC_ROUND_TRIP_SQL,
        tmp_path,
    )

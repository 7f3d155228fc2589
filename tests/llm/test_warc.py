import gzip
import io
import random

import pyarrow as pa
import pytest

from floatframe.llm import queries, queries_sql, warc, warc_format
from floatframe.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    build_gzip_record,
    scan_file,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    write_data_folder,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)

# All pages, URLs and corrupt data in this module are synthetic.
LONG = "<p>é" + generate_text(0, 40)
SHORT = "x" * 99


def pages(rows):
    return table(rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def record(number, compressed, block=None):
    headers = {"WARC-Type": "resource", "WARC-Record-ID": number}
    gzip_member = build_gzip_record(
        headers, block or generate_text(number, 50).encode(), 6
    )
    return gzip_member if compressed else gzip.decompress(gzip_member)


def scan(data, max_record_bytes=2**20):
    entries = list(scan_file(io.BytesIO(data), len(data), max_record_bytes))
    spans = sorted({(entry.offset, entry.offset + entry.length) for entry in entries})
    assert [0, *(stop for _, stop in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    record_ids = [
        int(entry.headers["warc-record-id"])
        for entry in entries
        if isinstance(entry, WarcRecord)
    ]
    return record_ids, [entry for entry in entries if isinstance(entry, CorruptRange)]


CORRUPTIONS = {
    "flipped byte": lambda data: data[:-40] + bytes([data[-40] ^ 1]) + data[-39:],
    "lost end": lambda data: data[:-60],
    "lost start": lambda data: data[5:],
    "lost middle": lambda data: data[:-90] + data[-70:],
    "noise": lambda data: random.Random(0).randbytes(50_000)
    + b"\x1f\x8b\x08WARC/1.0\r\n",
}


@pytest.mark.parametrize("compressed", [True, False])
@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_scan_recovers_after_corruption_and_reports_exact_range(
    damage, compressed, monkeypatch
):
    monkeypatch.setattr(warc_format, "WINDOW_BYTES", 100)
    first, second, *rest = (record(record_id, compressed) for record_id in range(4))
    corrupted = CORRUPTIONS[damage](second)
    record_ids, corrupt_ranges = scan(b"".join([first, corrupted, *rest]))
    assert record_ids == [0, 2, 3]
    assert [corrupt_range[:2] for corrupt_range in corrupt_ranges] == [
        (len(first), len(corrupted))
    ]


def test_scan_handles_mixed_compression_and_nested_oversized_or_truncated_records():
    nested = record(1, False, block=record(7, False) + record(8, True))
    assert scan(
        record(0, True) + nested + gzip.compress(record(2, False) + record(3, False))
    ) == ([0, 1, 2, 3], [])
    record_ids, corrupt_ranges = scan(
        record(0, True, b"x" * 5000) + record(1, True) + record(2, True)[:-3],
        max_record_bytes=1000,
    )
    assert (
        record_ids,
        [corrupt_range.problem for corrupt_range in corrupt_ranges],
    ) == ([1], ["too large", "cut off"])
    assert scan(b"") == ([], [])


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (5, "http://example.org/a b\r\n\r\n", LONG),
        (3, None, LONG),
        (3, None, LONG),
        (9, "", LONG),
    ]
    rows += [
        (10, "u", SHORT),
        (11, "u", SHORT),
        (12, "u", SHORT + "x"),
        (13, "u", SHORT + "x"),
    ]
    rows += [
        (14, "u", None),
        (15, "u" * 2**20, ""),
        (None, "u", "\r\n\r\nWARC/1.1\r\n"),
        (16, "u", LONG * 20_000),
    ]
    data_dir = write_data_folder(tmp_path, pages=pages(rows))
    assert_same_rows(
        queries.archived_pages(spark, data_dir),
        run_sql(queries_sql.ARCHIVED_PAGES, data_dir, "pages"),
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        queries.archived_pages(
            spark, write_data_folder(tmp_path, pages=pages([]))
        ).collect()
        == []
    )


def test_corrupt_record_is_reported_and_its_revisit_is_unresolved(spark, tmp_path):
    archive_dir = tmp_path / "two words"
    pages_df = with_conflicting_columns(
        spark, pages([(1, "u", LONG), (2, "u", LONG), (3, "u", "third")])
    ).coalesce(1)
    assert warc.write_archives(pages_df, str(archive_dir)) == 1
    (path,) = archive_dir.glob("*.warc.gz")
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == 3
    path.write_bytes(path.read_bytes()[:50] + path.read_bytes()[60:])
    corrupt_range, revisit, third = (
        warc.resolve_revisits(warc.scan_archives(spark, str(archive_dir)), "url")
        .sort("offset")
        .collect()
    )
    assert (
        corrupt_range.offset,
        corrupt_range.length,
        corrupt_range.problem is None,
    ) == (0, revisit.offset, False)
    assert (revisit.record_type, revisit.original, third.payload) == (
        "revisit",
        None,
        b"third",
    )

"""Tests for WARC reading and writing, the loser tree merge and the capture index."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelrank.llm import capture_index
from reelrank.llm.capture_index import build_capture_index, merge_sorted, url_key
from reelrank.llm.frames import checkpoint_table
from reelrank.llm.warc import read_archives, read_payloads, write_archives
from tests.llm.corpus import (
    SCHEMAS,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, from_epoch, create_df, collect_sorted


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16, 33])
def test_merge_sorted_handles_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [
        sorted(rng.choices(range(40), k=rng.choice([0, 1, 5, 30])))
        for _ in range(n_runs)
    ]
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


def test_url_key_normalises_urls(spark):
    expected_keys = {
        "HTTP://www.Example.org:80/a/?y&x#z": "org,example)/a?x&y",
        "https://me@blog.example.org:8080": "org,example,blog:8080)/",
        "https://example.org/a/b.html#x?y": "org,example)/a/b.html",
        "": ")/",
        None: "",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert (
        dict(collect_sorted(urls_df.select("url", url_key(col("url")))))
        == expected_keys
    )


def test_records_round_trip_and_follow_warc_format(spark, tmp_path, either_join):
    pages = edge_case_rows()["pages"]
    write_archives(create_df(spark, SCHEMAS["pages"], pages), str(tmp_path))
    records = read_archives(spark, str(tmp_path)).toArrow().to_pylist()
    payloads = {record["record_id"]: record["payload"] for record in records}
    restored = [
        (record["page_id"], payloads[record["refers_to_record"] or record["record_id"]])
        for record in records
    ]
    assert_rows_equal(
        restored, [(page_id, (html or "").encode()) for page_id, _, html in pages]
    )
    assert "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit" in {
        record["url"] for record in records
    }
    for record in records:
        gzip_member = (tmp_path / record["file"]).read_bytes()[record["offset"] :][
            : record["length"]
        ]
        header_block, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *fields = header_block.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        assert (
            version == "WARC/1.1"
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            ("WARC-Profile" in headers)
            == (headers["WARC-Type"] == "revisit")
            == (record["payload"] is None)
        )


def test_index_resolves_payload_for_every_capture(spark, tmp_path):
    pages = edge_case_rows()["pages"]
    path = str(tmp_path)
    write_archives(create_df(spark, SCHEMAS["pages"], pages), path, file_bytes=1)
    index_df = checkpoint_table(
        build_capture_index(read_archives(spark, path, payloads=False))
    )
    expected = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert_rows_equal(
        collect_sorted(
            read_payloads(with_conflicting_columns(index_df), index_df, path),
            "page_id",
            "payload",
        ),
        expected,
    )

    # Deliberately corrupt an unrelated archive; resolving the revisit record must not read it.
    (tmp_path / index_df.filter("page_id = 9").first()["file"]).write_bytes(b"oops")
    revisit_df = index_df.filter("page_id = 8")
    assert collect_sorted(
        read_payloads(revisit_df, index_df, path), "record_type", "payload"
    ) == [("revisit", "é".encode() * 50)]
    assert collect_sorted(read_payloads(revisit_df, revisit_df, path), "payload") == [
        (None,)
    ]
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, SCHEMAS["pages"], pages), path)


def test_truncated_archive_raises(spark, tmp_path):
    write_archives(
        create_df(
            spark, SCHEMAS["pages"], [(1, "https://example.org", random_text(1, 99))]
        ),
        str(tmp_path),
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    # Deliberately truncate the archive mid-record.
    archive.write_bytes(archive.read_bytes()[:-20])
    with pytest.raises(Exception, match="middle of a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_captures_are_globally_sorted_when_hot_url_spans_range_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "ENTRIES_PER_RANGE", 40)
    rng = random.Random(0)
    captures = [
        (rng.choice(["hot", f"p{rng.randrange(50)}"]), rng.randrange(100) / 4, n)
        for n in range(600)
    ]
    rows = [
        (n, f"https://example.org/{path}", random_text(n % 70, 30), from_epoch(ts))
        for path, ts, n in captures
    ]
    pages_df = create_df(spark, f"{SCHEMAS['pages']}, fetched timestamp", rows)
    assert (
        write_archives(pages_df, str(tmp_path), "fetched", file_bytes=10_000).count()
        > 20
    )
    index_df = build_capture_index(read_archives(spark, str(tmp_path), payloads=False))
    totals = Counter(path for path, _, _ in captures)
    running_counts = Counter()
    expected = []
    for position, (path, ts, n) in enumerate(sorted(captures)):
        running_counts[path] += 1
        expected.append(
            (
                position,
                n,
                from_epoch(ts),
                running_counts[path],
                totals[path],
                n % 70 if n >= 70 else None,
            )
        )
    assert (
        collect_sorted(
            index_df,
            "position",
            "page_id",
            "captured_at",
            "capture_number",
            "n_captures",
            "refers_to",
        )
        == expected
    )

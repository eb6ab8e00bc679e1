"""Tests for WARC round trips and random access to indexed gzip members. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pytest

from panelrisk.llm import jobs, warc
from panelrisk.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def round_trip(pages_df, output_dir):
    warc.write_archives(pages_df, f"{output_dir}/whole files")
    warc.normalise_archives(
        pages_df.sparkSession, f"{output_dir}/whole files", f"{output_dir}/by record"
    )
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, f"{output_dir}/by record")
    ).collect()


def test_round_trip_deduplicates_large_payloads_and_preserves_edge_case_pages(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\n"
    response_bodies = [
        large,
        small,
        small,
        None,
        "",
        embedded_header,
        "long " * 1_000_000,
    ]
    responses = [
        *(
            (page_id, f"http://a.example/{page_id}", html)
            for page_id, html in enumerate(response_bodies, 10)
        ),
        (None, None, large),
    ]
    responses += [responses[0], (20, "http://a.example/\r\nWARC-Type: revisit", "x")]
    revisits = [(-1, None, large), (2, "http://b.example/ü", large)]
    pages_df = (
        create_small_dataframe(spark, responses + revisits, SCHEMA)
        .selectExpr("*", "0 AS digest")
        .repartition(3)
    )

    def make_record(page_id, url, html, refers_to=None):
        payload = (html or "").encode()
        url = (url or "about:blank").replace("\r\n", "%0D%0A")
        metadata = refers_to, len(payload), hashlib.sha1(payload).hexdigest()
        return (
            (page_id, url, "revisit", *metadata, None)
            if refers_to
            else (page_id, url, "response", *metadata, payload)
        )

    expected = [
        *(make_record(*row) for row in responses),
        *(make_record(*row, 10) for row in revisits),
    ]
    assert Counter(
        (*row[:2], *row[3:]) for row in round_trip(pages_df, tmp_path)
    ) == Counter(expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(create_small_dataframe(spark, [], SCHEMA), tmp_path) == []


@pytest.mark.job(jobs.archived_pages, "medium")
def test_indexed_members_cover_each_archive_and_preserve_original_bytes(run):
    for stream in run.folder.glob("streams/part-*.gz"):
        [archive] = run.folder.glob(
            f"archives/{stream.name.partition('.')[0]}*.warc.gz"
        )
        content, index_text = (
            archive.read_bytes(),
            archive.with_name(archive.name + warc.INDEX_SUFFIX).read_text(),
        )
        members = [
            content[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index_text.splitlines())
        ]
        records = list(map(gzip.decompress, members))
        assert b"".join(members) == content and b"".join(records) == gzip.decompress(
            stream.read_bytes()
        )
        assert all(
            record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Record-ID") == 1
            for record in records
        )
    digests = {
        page_id: hashlib.sha1(html.encode()).hexdigest()
        for page_id, _, html in run.source("pages").values
    }
    assert dict(run.rows[["page_id", "payload_digest"]].values) == digests


def test_reads_third_party_archive_and_reports_truncated_archive(spark, tmp_path):
    digest = hashlib.sha1(b"body")
    content = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    ) % base64.b32encode(digest.digest())
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(content[:54]))
    assert (
        warc.normalise_archives(spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/good")
        .first()
        .records
        == 2
    )
    records_df = warc.read_records(warc.read_index(spark, f"{tmp_path}/good")).select(
        "record_type", "payload_digest"
    )
    assert dict(records_df.collect()) == dict.fromkeys(
        ["resource", "revisit"], digest.hexdigest()
    )
    with pytest.raises(Exception, match="cut.warc.gz is not a complete"):
        warc.normalise_archives(spark, f"{tmp_path}/cut.warc.gz", f"{tmp_path}/bad")
    assert not list(tmp_path.glob("bad/*.warc.gz*"))


def test_archived_pages_job_is_idempotent(spark, folders, tmp_path):
    first_result = jobs.archived_pages(spark, folders["small"], str(tmp_path)).toArrow()
    assert_same_rows(
        jobs.archived_pages(spark, folders["small"], str(tmp_path)), first_result
    )

"""Tests for WARC round trips and selective index lookups on synthetic pages."""

import gzip
import json
from collections import Counter

import pytest

from shelfcast.llm import warc
from shelfcast.llm.capture_index import url_sort_key
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import make_random_text, with_conflicting_columns

SHARED, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (n, f"http://site{n % 4}.example.org/{n}", make_random_text(n, 200))
        for n in range(60)
    ),
    *((n, "http://hot.example.com/", SHARED) for n in range(100, 140)),
    (139, "http://hot.example.com/", SHARED),
    (None, "http://example.com:8080/no-id", SHARED),
    (200, None, None),
    (201, "no url\r\nWARC-Type: revisit", ""),
    (202, "https://example.com/" + "é" * 900, SMALL),
    (203, "https://notexample.com/a b", SMALL),
    (204, "http://example.com", "\r\n\r\nWARC/1.1\r\n" + make_random_text(1, 200_000)),
]


def create_pages_df(spark):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", PAGES),
        ["digest", "refers_to"],
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warc.write_archive(
            create_pages_df(spark), str(archive_dir), file_bytes=50_000, block_lines=4
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return archive_dir


def test_round_trip_preserves_all_pages_and_payloads(spark, archive):
    captures = (
        warc.read_urls(create_pages_df(spark), str(archive)).drop("url").collect()
    )
    assert Counter(map(tuple, captures)) == Counter(
        (
            page_id,
            *(("revisit", 139) if page_id in range(100, 139) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    )


def test_archives_are_standard_gzip_and_omit_revisit_payloads(archive):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive.glob("warc/*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Record-ID: ") == len(PAGES)
    assert (
        content.count(b"\r\nWARC-Type: revisit"),
        content.count(SHARED.encode()),
    ) == (39, 3)


def test_index_is_globally_sorted_with_sparse_block_directory(archive):
    shards = sorted(
        gzip.decompress(path.read_bytes()).splitlines()
        for path in archive.glob("index/*.cdxj.gz")
    )
    lines = [line for shard in shards for line in shard]
    assert len(shards) > 1 and lines == sorted(lines) and len(lines) == len(PAGES)
    blocks = [
        json.loads(gzip.decompress(path.read_bytes()))
        for path in archive.glob("index/*.blocks.json.gz")
    ]
    assert sum(map(len, blocks)) == sum(-(-len(shard) // 4) for shard in shards)


def test_domain_lookup_matches_subdomains_and_ports_but_not_other_domains(
    spark, archive
):
    captures_df = warc.read_domains(
        frame(spark, "domain string", [("Example.com",), ("absent.net",)]), str(archive)
    )
    assert {row.page_id for row in captures_df.select("page_id").collect()} == {
        *range(100, 140),
        None,
        202,
        204,
    }


def test_url_lookup_skips_unrelated_blocks(spark, archive, tmp_path):
    (tmp_path / "warc").symlink_to(archive / "warc")
    (tmp_path / "index").mkdir()
    for path in archive.glob("index/[!.]*"):
        # Corrupt the shards without the requested host so that reading one would fail.
        is_unrelated = path.name.endswith(
            ".cdxj.gz"
        ) and b"site2" not in gzip.decompress(path.read_bytes())
        (tmp_path / "index" / path.name).write_bytes(
            b"damaged" if is_unrelated else path.read_bytes()
        )
    urls_df = frame(
        spark,
        "url string",
        [("https://SITE2.example.org:443/30#top",), ("http://site2.example.org/31",)],
    )
    captures_df = warc.read_urls(urls_df, str(tmp_path))
    assert rows_to_dict(captures_df, "page_id", "url") == {
        30: "http://site2.example.org/30"
    }


def test_overwriting_completed_archive_raises(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_archive(create_pages_df(spark), str(archive))


def test_url_sort_key_reverses_host():
    assert (
        url_sort_key("https://user@WWW.Example.com:8080?b#c")
        == "com,example,www:8080)/?b"
    )
    assert url_sort_key("about:blank") == ")/about:blank"

"""Two-level capture index: sorted lines in compressed blocks, with a sparse block directory.

Each line starts with a SURT-style URL key whose host is reversed, so a domain and its subdomains
sort together. Spark range-partitions the lines into sorted shards. Each shard has a directory with
the first line of every block, and the `shards.json` manifest, written last, lists the first line of
every shard. Lookups binary-search those first lines and read only blocks that may contain a match.
"""

from __future__ import annotations

import hashlib
import json
import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.members import MemberLocation, read_members, write_members
from shelfcast.sources import files

MANIFEST_FILE = "shards.json"
MAX_KEY_LENGTH = 512
_URL_PATTERN = re.compile(
    r"[^:/?#]*://(?:[^/?#]*@)?([^/?#]*?)(?::(?:80|443)|(:\d+))?((?:[/?][^#]*)?)(?:#.*)?"
)


def escape_url(url: bytes) -> str:
    """Percent-encode spaces and bytes outside printable ASCII. An empty URL becomes `about:blank`."""
    return quote(url, safe=string.punctuation) or "about:blank"


def url_sort_key(url: str) -> str:
    """Return the sort key of an escaped URL: `https://www.Example.com/a?b#c` gives `com,example,www)/a?b`.

    Unparseable URLs get an empty host. Overlong keys are truncated and suffixed with the full key's hash.
    """
    match = _URL_PATTERN.fullmatch(url)
    host, port, path_and_query = match.groups("") if match else ("", "", url)
    key = f"{','.join(reversed(host.lower().split('.')))}{port})/{path_and_query.removeprefix('/')}"
    if len(key) > MAX_KEY_LENGTH:
        return f"{key[:MAX_KEY_LENGTH]}#{hashlib.sha1(key.encode()).hexdigest()}"
    return key


def url_prefixes(url: bytes) -> list[str]:
    """Return the index line prefixes that match a URL."""
    return [url_sort_key(escape_url(url)) + " "]


def domain_prefixes(domain: bytes) -> list[str]:
    """Return the index line prefixes that match a host on any port, including its subdomains."""
    host = url_sort_key(f"://{escape_url(domain)}").removesuffix(")/")
    return [host + delimiter for delimiter in "):,"]


def write_index(lines_df: DataFrame, folder: str, block_lines: int) -> None:
    """Sort the ASCII column `line` and write it as an index. A key's lines may span blocks and shards."""
    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    schema = "first string, file string, offset long, length long"
    shards = sorted_df.mapInArrow(
        partial(_write_shard, folder, block_lines), schema
    ).collect()
    files.write_text(
        lines_df.sparkSession, f"{folder}/{MANIFEST_FILE}", json.dumps(sorted(shards))
    )


def find_lines(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Return each index `line` that starts with a `prefix`, once per distinct matching prefix."""
    spark = prefixes_df.sparkSession
    manifest = files.require_path(
        spark, f"{folder}/{MANIFEST_FILE}", "The capture index"
    )
    shards = json.loads(files.read_text(spark, manifest))
    first_lines = [first_line for first_line, *_ in shards]
    directories = [MemberLocation(*directory) for _, *directory in shards]

    @F.arrow_udf("array<int>")
    def find_shards(prefixes: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_find_candidate_range(first_lines, prefix))
                for prefix in prefixes.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    lookups_df = (
        prefixes_df.select("prefix")
        .distinct()
        .withColumn("shard", F.explode(find_shards("prefix")))
    )
    sorted_df = lookups_df.repartition("shard").sortWithinPartitions("shard", "prefix")
    return sorted_df.mapInArrow(
        partial(_search_shards, folder, directories), "line string"
    )


def _find_prefix_slice(lines: Sequence[str], prefix: str) -> slice:
    return slice(bisect_left(lines, prefix), bisect_left(lines, prefix + "\x7f"))


def _find_candidate_range(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of the shards or blocks that may contain `prefix`, given their first lines."""
    matching = _find_prefix_slice(first_lines, prefix)
    return range(max(matching.start - 1, 0), matching.stop)


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if (first_line := next(lines, None)) is None:
        return
    blocks = batched(chain([first_line], lines), block_lines)
    entries = write_members(
        folder, ".cdxj.gz", ((b[0], "\n".join([*b, ""]).encode()) for b in blocks)
    )
    [(_, directory)] = write_members(
        folder, ".blocks.json.gz", [(first_line, json.dumps(entries).encode())]
    )
    yield pa.RecordBatch.from_pylist([{"first": first_line, **directory._asdict()}])


def _search_shards(
    folder: str,
    directories: Sequence[MemberLocation],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, lookups in groupby(
            batch.to_pylist(), lambda lookup: lookup["shard"]
        ):
            [directory] = read_members(folder, [directories[shard]])
            first_lines, blocks = zip(*json.loads(directory))
            prefixes_by_block = defaultdict(list)
            for lookup in lookups:
                for block_idx in _find_candidate_range(first_lines, lookup["prefix"]):
                    prefixes_by_block[MemberLocation(*blocks[block_idx])].append(
                        lookup["prefix"]
                    )
            for content, prefixes in zip(
                read_members(folder, prefixes_by_block), prefixes_by_block.values()
            ):
                lines = content.decode().splitlines()
                matches = [
                    line
                    for prefix in prefixes
                    for line in lines[_find_prefix_slice(lines, prefix)]
                ]
                yield pa.record_batch({"line": pa.array(matches, pa.string())})

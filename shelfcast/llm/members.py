"""Read and write multi-member gzip files, with random access to each member by byte range.

Tasks access the directory through PyArrow, so it may be a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyarrow import fs

COMPRESSION_LEVEL = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MemberLocation(NamedTuple):
    """The file name and byte range of a gzip member."""

    file: str
    offset: int
    length: int


def write_members[Label](
    directory: str, suffix: str, contents: Iterable[tuple[Label, bytes]]
) -> list[tuple[Label, MemberLocation]]:
    """Write one file with a gzip member per item, and return each label with its member's location.

    Data goes to a hidden temporary file that is renamed to its content digest when complete. This
    makes the write idempotent: retried or concurrent attempts can only write the same bytes to a
    given name.
    """
    filesystem, base_path = _resolve_filesystem(directory)
    filesystem.create_dir(base_path)
    temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
    digest, ranges = hashlib.sha1(), []
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for label, content in contents:
            member = zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)
            ranges.append((label, stream.tell(), len(member)))
            stream.write(member)
            digest.update(member)
    filename = digest.hexdigest() + suffix
    filesystem.move(temp_path, f"{base_path}/{filename}")
    return [
        (label, MemberLocation(filename, offset, length))
        for label, offset, length in ranges
    ]


def read_members(directory: str, members: Iterable[MemberLocation]) -> Iterator[bytes]:
    """Yield each decompressed member using range reads. Consecutive members of a file share one handle."""
    filesystem, base_path = _resolve_filesystem(directory)
    for filename, file_members in groupby(members, lambda member: member.file):
        with filesystem.open_input_file(f"{base_path}/{filename}") as file:
            for member in file_members:
                yield zlib.decompress(
                    file.read_at(member.length, member.offset), _GZIP_WBITS
                )


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:(//)?", "", directory).rstrip("/")
    return (
        fs.FileSystem.from_uri(path)
        if "://" in path
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )

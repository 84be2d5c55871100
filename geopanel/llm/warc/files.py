"""Reaching archive files from inside tasks."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem

ARCHIVE_SUFFIX = ".warc.gz"
# Makes zlib read and write the gzip container.
GZIP_WINDOW_BITS = 31


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path in Hadoop's spelling, and the path within that system."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe=":/@")
    )

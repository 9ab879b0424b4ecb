"""Files that tasks write and read themselves, in the cluster's shared folder."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI; a plain path is on a mounted disk."""
    if re.match(r"\w+:/", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def new_file(uri: str):
    """Open a file for writing, making its folder."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def existing_file(uri: str):
    """Open a file for reading at any place."""
    system, path = locate(uri)
    return system.open_input_file(path)

"""Streaming jobs: tables read as streams and applied incrementally, exactly once."""

from __future__ import annotations

import os


def stream_path(path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as a glob matching it."""
    if "://" not in path and os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path

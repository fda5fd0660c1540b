"""Path checks for writers."""

from __future__ import annotations

import posixpath
import re


def _normal(path: str) -> str:
    path = re.sub(r"^file:(//)?", "", path)
    return posixpath.normpath(path)


def check_not_inside(dst: str, src: str) -> None:
    """Refuse a destination equal to or inside the source folder."""
    s, d = _normal(src), _normal(dst)
    if d == s or d.startswith(s.rstrip("/") + "/"):
        raise ValueError(f"destination {dst!r} is equal to or inside source {src!r}")

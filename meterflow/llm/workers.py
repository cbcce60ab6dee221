"""What Python workers keep between tasks: built once per worker and definition."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_KEPT: dict[Any, Any] = {}


def kept(key: Any, build: Callable[[], Any]) -> Any:
    """The object built for ``key``; only the newest few stay in memory."""
    if key not in _KEPT:
        while len(_KEPT) >= 2:
            _KEPT.pop(next(iter(_KEPT)))
        _KEPT[key] = build()
    return _KEPT[key]

"""Large helpers that a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")
_kept: dict[Hashable, object] = {}


def keep(key: Hashable, build: Callable[[], Kept]) -> Kept:
    """What `build` has made for `key` in this process. Only one helper is kept: workers serve one
    operator after another, and their memory is bounded."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def free() -> None:
    """Let go of what the worker keeps; operators that keep nothing begin with this."""
    _kept.clear()
    pa.default_memory_pool().release_unused()

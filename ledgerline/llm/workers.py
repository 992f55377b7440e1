"""Large tables kept in a Spark executor's Python process between tasks.

Processes outlive the stage that fills their tables, and an executor has one
for each of its cores. So a process keeps the tables of one operator only:
those of another, and any operator that asks for none, take their place.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` gave for ``key``, built now unless this process still has it."""
    if key not in _kept:
        release()
        _kept[key] = build()
    return _kept[key]


def release() -> None:
    """Drop all tables; called where a stage with large batches of its own begins."""
    _kept.clear()

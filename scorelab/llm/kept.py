"""What a Python process keeps from one task to the next.

Spark uses its Python processes again for later tasks.  A vocabulary with the words
encoded so far can take hundreds of megabytes, so a process keeps only the one that
was asked for last, and operators that need the memory themselves clear it.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def once(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, built again only if something else was asked for in between."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def clear() -> None:
    """Let go of what is kept."""
    _kept.clear()

"""One remembered object for each Python worker.

Workers serve one operator after another. What an operator builds for its
tasks, such as a tokenizer with the words it has seen, stays for the next task
of the same kind and goes when another operator needs the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}


def forget_others(key: Hashable = None) -> None:
    """Drop what is remembered under any other key, and give back the memory of past batches."""
    for other in [k for k in _held if k != key]:
        del _held[other]
    pa.default_memory_pool().release_unused()


def remembered(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object kept under ``key``, built if it isn't there; all others are dropped."""
    if key not in _held:
        forget_others()
        _held[key] = build()
    return _held[key]

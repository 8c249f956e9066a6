"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


@contextmanager
def stopping_once_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Patch `method` to run normally but raise OSError once, after call number `calls` completes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise OSError(f"stopped after {method}")
        return result

    with patch.object(owner, method, wrapper):
        yield

"""A bounded memory of results that keeps what is in use."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Remembered(dict):
    """Results of `make` by key, each made when first asked for.

    Call `trim` between pieces of work. Beyond `limit` results it starts anew and only takes over those
    that are asked for again, so frequent keys stay and rare ones go.
    """

    def __init__(self, make: Callable[[Any], Any], limit: int):
        super().__init__()
        self.make, self.limit = make, limit
        self.older: dict[Hashable, Any] = {}

    def __missing__(self, key: Hashable) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()

"""Results that a Python worker remembers, within a number of bytes."""

from __future__ import annotations

#: What an entry takes, about: a short text, a short value and its place in the table.
ENTRY_BYTES = 160


class Remembered:
    """Entries that were used lately, within a number of bytes.

    When half of them are taken, a new generation starts. What is asked for
    again moves to it, and the generation before the last is forgotten.
    """

    def __init__(self, limit: int) -> None:
        # Plain dictionaries of texts cost the garbage collector nothing.
        self.recent: dict[str, str | bytes | bool] = {}
        self.older: dict[str, str | bytes | bool] = {}
        self.most = max(1, limit // (2 * ENTRY_BYTES))

    def get(self, key: str) -> str | bytes | bool | None:
        value = self.recent.get(key)
        if value is None:
            value = self.older.get(key)
            if value is not None:
                self.add(key, value)
        return value

    def add(self, key: str, value: str | bytes | bool) -> None:
        if len(self.recent) >= self.most:
            self.recent, self.older = {}, self.recent
        self.recent[key] = value

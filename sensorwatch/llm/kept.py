"""Results of a function kept by their argument, within bounds."""

from __future__ import annotations

from collections.abc import Callable


class Kept(dict):
    """``kept[x]`` is ``function(x)``, computed when x is new.

    When ``size`` results are new, those of the time before are dropped and the others stay as the older half; so what
    comes often is always there, and at most twice ``size`` are held.
    """

    def __init__(self, function: Callable, size: int):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        self.keep(key, self.function(key) if value is None else value)
        return self[key]

    def keep(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value

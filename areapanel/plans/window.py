"""The study window: the run of consecutive years a study covers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyWindow:
    """Years ``first`` to ``last`` inclusive."""

    first: int = 2007
    last: int = 2011

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError("a study window needs first <= last")

    @property
    def periods(self) -> list[int]:
        return list(range(self.first, self.last + 1))

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return [(y, y + 1) for y in range(self.first, self.last)]


DEFAULT_WINDOW = StudyWindow()

"""Sliding window specs. A `Ladder` is a sequence of `Rung`s, each a label, length and slide."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

DEFAULT_SLIDE_S = 10
DEFAULT_LATENESS_S = 10


@dataclass(frozen=True)
class Rung:
    """Spec for windows of `length_s` seconds starting every `slide_s` seconds from the epoch.

    Window ends are exclusive. The slide need not divide the length; equal values give tumbling
    windows. `offset_s` shifts every window start later by that many seconds.
    """

    label: str
    length_s: int
    slide_s: int = DEFAULT_SLIDE_S
    offset_s: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.length_s:
            raise ValueError(
                f"window {self.label!r}: the slide ({self.slide_s} s) must be positive "
                f"and no longer than the length ({self.length_s} s)"
            )

    @property
    def pane_s(self) -> int:
        """Length in seconds of the largest epoch-aligned pane that no window boundary splits."""
        return gcd(self.length_s, self.slide_s, self.offset_s)


Ladder = Sequence[Rung]

# The standard windows: label, length and slide in seconds.
STANDARD_LADDER: Ladder = (
    Rung("30s", 30, 5),
    Rung("1m", 60, 10),
    Rung("5m", 300, 50),
    Rung("15m", 900, 120),
    Rung("30m", 1800, 300),
    Rung("1h", 3600, 600),
)


def scale_windows(ladder: Ladder, factor: int) -> Ladder:
    """Scale lengths, slides and offsets by `factor` for slower feeds. Labels are unchanged."""
    return tuple(
        Rung(
            rung.label,
            rung.length_s * factor,
            rung.slide_s * factor,
            rung.offset_s * factor,
        )
        for rung in ladder
    )


def common_pane_s(ladder: Ladder) -> int:
    """Return the largest pane size in seconds from which all windows in `ladder` can be built."""
    return gcd(*(rung.pane_s for rung in ladder)) or 1

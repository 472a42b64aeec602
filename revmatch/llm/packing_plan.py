"""Build a packing plan from a histogram of item lengths.

Items of equal length are interchangeable, so the plan is a list of window layouts with repeat
counts. Plan size and planning time depend on the largest window, not on the size of the corpus.
"""

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class TierConfig:
    """Window sizes, tokens per training step and the minimum gap worth splitting an item for."""

    sizes: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 65_536
    min_gap: int = 16

    def __post_init__(self):
        if (
            not self.sizes
            or self.sizes[0] < 1
            or list(self.sizes) != sorted(set(self.sizes))
        ):
            raise ValueError("sizes must be positive and ascending")
        if self.step_tokens < self.sizes[-1] or self.min_gap < 1:
            raise ValueError(
                "a step must hold the longest window, and min_gap must be positive"
            )

    def route(self, length: int) -> int:
        """Return the smallest size that fits exactly or leaves `min_gap` free, else the largest."""
        eligible_sizes = (
            size
            for size in self.sizes
            if size == length or size - length >= self.min_gap
        )
        return next(eligible_sizes, self.sizes[-1])


class Slot(NamedTuple):
    """Placement of a token range from the concatenation of all items of one `length`.

    Tokens `low` to `high` fill spans of `width` tokens, located at `offset` in consecutive
    sequences starting at `first_sequence`. The first `skip` tokens across them are already in use.
    """

    length: int
    low: int
    high: int
    skip: int
    width: int
    offset: int
    first_sequence: int
    tier: int
    tier_first_sequence: int
    tier_first_step: int


@dataclass
class _WindowLayout:
    """A layout shared by `count` windows: whole items followed by a `gap` for split items."""

    tier: int
    items: Counter[int]
    gap: int
    count: int

    def attention_cost(self) -> int:
        return (
            sum(length**2 * n_items for length, n_items in self.items.items())
            + self.gap**2
        )


def plan_slots(histogram: Mapping[int, int], tiers: TierConfig) -> list[Slot]:
    """Assign every token of every item to exactly one slot."""
    layouts = list(_pack_best_fit_decreasing(Counter(histogram), tiers))
    fillers = _extract_filler_items(layouts, tiers)
    filler_queue = deque(
        (length, length * count) for length, count in sorted(fillers.items())
    )
    slots, allocated = [], Counter()

    def add_slot(length: int, tokens: int, *slot_fields: int) -> None:
        slots.append(
            Slot(length, allocated[length], allocated[length] + tokens, *slot_fields)
        )
        allocated[length] += tokens

    for layout, *sequence_fields in _number_windows(layouts, tiers):
        offset = filled = 0
        for length, n_items in layout.items.items():
            add_slot(
                length,
                length * n_items * layout.count,
                0,
                length * n_items,
                offset,
                *sequence_fields,
            )
            offset += length * n_items
        while capacity := layout.gap * layout.count - filled:
            length, tokens = filler_queue.popleft()
            if tokens > capacity:
                filler_queue.appendleft((length, tokens - capacity))
            add_slot(
                length,
                min(tokens, capacity),
                filled,
                layout.gap,
                offset,
                *sequence_fields,
            )
            filled += min(tokens, capacity)
    return slots


def _pack_best_fit_decreasing(
    remaining: Counter[int], tiers: TierConfig
) -> Iterator[_WindowLayout]:
    """Pack items by best-fit decreasing, filling gaps from the same tier, then shorter tiers."""
    lengths = sorted(remaining)

    def find_best_fit(gap: int, items: Counter[int]) -> int | None:
        """Prefer an exact fit, then the longer of an exact pair, then the longest eligible item."""

        def is_available(length: int, required: int = 1) -> bool:
            return remaining[length] >= items[length] + required

        if is_available(gap):
            return gap
        candidates = list(
            filter(is_available, reversed(lengths[: bisect_right(lengths, gap)]))
        )
        pair_fits = (
            length
            for length in candidates
            if is_available(gap - length, 1 + (2 * length == gap))
        )
        partial_fits = (
            length for length in candidates if gap - length >= tiers.min_gap
        )
        return next(pair_fits, None) or next(partial_fits, None)

    while lengths:
        tier, items = tiers.route(lengths[-1]), Counter([lengths[-1]])
        gap = tier - lengths[-1]
        while length := find_best_fit(gap, items):
            items[length] += 1
            gap -= length
        count = min(remaining[length] // n_items for length, n_items in items.items())
        yield _WindowLayout(tier, items, gap if gap >= tiers.min_gap else 0, count)
        for length, n_items in items.items():
            remaining[length] -= n_items * count
            if not remaining[length]:
                lengths.remove(length)


def _extract_filler_items(
    layouts: list[_WindowLayout], tiers: TierConfig
) -> Counter[int]:
    """Remove the emptiest windows of the shortest tiers until their items can fill all other gaps.

    Any remainder fits in a single window, which is appended to `layouts`.
    """
    fillers: Counter[int] = Counter()
    unfilled = sum(layout.gap * layout.count for layout in layouts)
    with_gaps = (layout for layout in layouts if layout.gap)
    for layout in sorted(with_gaps, key=lambda layout: (layout.tier, -layout.gap)):
        if unfilled <= 0:
            break
        n_removed = min(layout.count, -(-unfilled // layout.tier))
        layout.count -= n_removed
        unfilled -= n_removed * layout.tier
        fillers.update(
            {length: n_items * n_removed for length, n_items in layout.items.items()}
        )
    if unfilled < 0:
        layouts.append(_WindowLayout(tiers.route(-unfilled), Counter(), -unfilled, 1))
    return fillers


def _number_windows(
    layouts: Sequence[_WindowLayout], tiers: TierConfig
) -> Iterator[tuple]:
    """Number windows by tier and attention cost, so that cost is balanced within each step."""
    sequence_id = step_id = 0
    for tier in tiers.sizes:
        tier_start = sequence_id
        tier_layouts = (
            layout for layout in layouts if layout.tier == tier and layout.count
        )
        for layout in sorted(tier_layouts, key=_WindowLayout.attention_cost):
            yield layout, sequence_id, tier, tier_start, step_id
            sequence_id += layout.count
        step_id += -(-(sequence_id - tier_start) // (tiers.step_tokens // tier))

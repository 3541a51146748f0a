"""Earliest-deadline-first block scheduling, computed over independent slot ranges.

The blocks released before a range are known in closed form, but not which of them are still pending
(at most one per source). Each range therefore gets a trial run with no pending blocks. The trials
determine which blocks carry over from each range to the next, and with that state the ranges
produce exactly the same slot assignments as a single sequential run.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

# A block's (deadline, source). Lower values are scheduled first.
Priority = tuple[int, int]


@dataclass(frozen=True)
class TrialRun:
    """The result of scheduling a slot range with no blocks pending at its start.

    Attributes:
        idle: the number of unused slots.
        left: the released blocks that were not scheduled.
        early: the scheduled blocks that could be deferred to a later range.
    """

    start: int
    stop: int
    idle: int
    left: list[Priority]
    early: list[Priority]


class Schedule:
    """Schedule ``blocks[i]`` blocks of source i in proportion to integer ``shares`` of any size.

    All blocks are scheduled before slot ``end``. Run time scales with the number of blocks, not the
    number of slots.
    """

    def __init__(self, shares: Sequence[int], blocks: Sequence[int]):
        self.shares = shares
        self.blocks = blocks
        self.period = sum(shares)
        last_releases = (
            self.release(source, count - 1) for source, count in enumerate(blocks)
        )
        self.end = max(last_releases, default=0) + 2 * len(shares)

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which a block may be scheduled."""
        return block * self.period // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        """Return the slot before which a block must be scheduled."""
        return -(-(block + 1) * self.period // self.shares[source])

    def taken(self, slot: int, pending: Iterable[int] = ()) -> list[int]:
        """Count each source's blocks released before ``slot``, minus one for ``pending`` sources."""
        pairs = zip(self.shares, self.blocks)
        counts = [min(-(-slot * share // self.period), count) for share, count in pairs]
        for source in pending:
            counts[source] -= 1
        return counts

    def run(
        self, start: int, stop: int, pending: Iterable[int] = ()
    ) -> Iterator[tuple[int, ...]]:
        """Yield (source, block, release, deadline, slot) for each assigned slot in a range.

        Deadline ties are broken by source order.
        """
        unreleased, released, slot = [], [], start

        def enqueue(source: int, block: int) -> None:
            if block < self.blocks[source]:
                heapq.heappush(unreleased, (self.release(source, block), source, block))

        for source, block in enumerate(self.taken(start, pending)):
            enqueue(source, block)
        while released or unreleased:
            if not released:
                slot = max(slot, unreleased[0][0])
            if slot >= stop:
                return
            while unreleased and unreleased[0][0] <= slot:
                release, source, block = heapq.heappop(unreleased)
                heapq.heappush(
                    released, (self.deadline(source, block), source, block, release)
                )
            deadline, source, block, release = heapq.heappop(released)
            yield source, block, release, deadline, slot
            enqueue(source, block + 1)
            slot += 1

    def trial(self, range_index: int, range_size: int) -> TrialRun:
        """Trial-run one of the consecutive ranges that each release about ``range_size`` blocks."""
        start, stop = (
            (
                bisect_left(
                    range(self.end),
                    i * range_size,
                    key=lambda slot: sum(self.taken(slot)),
                )
                if i * range_size < sum(self.blocks)
                else self.end
            )
            for i in (range_index, range_index + 1)
        )
        scheduled = self.taken(start)
        idle_slots = stop - start
        deferrable = []
        for source, block, _, deadline, _ in self.run(start, stop):
            scheduled[source], idle_slots = block + 1, idle_slots - 1
            if deadline > stop:
                deferrable.append((deadline, source))
        lagging_sources = (
            source
            for source, count in enumerate(self.taken(stop))
            if scheduled[source] < count
        )
        unscheduled = [
            (self.deadline(source, scheduled[source]), source)
            for source in lagging_sources
        ]
        return TrialRun(start, stop, idle_slots, unscheduled, deferrable)


def linked_ranges(trials: Iterable[TrialRun]) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (start, stop, pending sources) for each range, given all trial runs in order.

    Pending blocks fill a range's idle slots first, then displace its lowest-priority blocks.
    """
    pending = []
    for trial in trials:
        yield trial.start, trial.stop, [source for _, source in pending]
        pending = trial.left + heapq.nlargest(
            len(pending) - trial.idle, pending + trial.early
        )

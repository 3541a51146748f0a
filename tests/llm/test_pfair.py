"""Tests that independently computed Pfair ranges combine into the exact sequential schedule."""

from hypothesis import given
from hypothesis import strategies as st

from quarterwatt.llm.frames import get_partition_count
from quarterwatt.llm.pfair import Schedule, linked_ranges

SOURCES = st.tuples(st.integers(1, 60) | st.integers(1, 10**12), st.integers(1, 60))


@given(st.lists(SOURCES, min_size=1, max_size=12), st.integers(1, 40))
def test_linked_ranges_match_sequential_schedule(sources, range_size):
    schedule = Schedule(*zip(*sources))
    trials = [
        schedule.trial(n, range_size)
        for n in range(get_partition_count(sum(schedule.blocks), range_size))
    ]
    assignments = [
        entry
        for range_args in linked_ranges(trials)
        for entry in schedule.run(*range_args)
    ]

    assert assignments == list(schedule.run(0, schedule.end))
    assert len({slot for *_, slot in assignments}) == sum(schedule.blocks)
    assert all(
        release <= slot < deadline for *_, release, deadline, slot in assignments
    )

from datetime import timedelta
from random import Random

import pytest

from growthlens.operators.funnels import (
    Funnel,
    funnel_counts,
    session_funnel,
    get_step_events,
    undecided_steps,
    build_user_paths,
)
from tests.support import assert_rows, at, day, collect_rows

EVENTS_SCHEMA = "user_id int, event_time timestamp_ntz, event_type string"
MONDAY_NOON = at("2026-01-05 12:00")


def after(minutes: float):
    return MONDAY_NOON + timedelta(minutes=minutes)


def random_events(seed: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (rng.randrange(60), after(20 * rng.randrange(12)), rng.choice("abcdx"))
        for _ in range(500)
    ]


def brute_force_funnel_paths(events: list[tuple], funnel: Funnel) -> list[tuple]:
    """Compute each user's funnel path by scanning all of their events for every step."""
    paths = []
    for user in {user for user, _, event_type in events if event_type in funnel.steps}:
        path = []
        for step in funnel.steps:
            times = [
                time
                for event_user, time, event_type in events
                if (event_user, event_type) == (user, step)
            ]
            if path:
                times = [time for time in times if path[-1] and time >= path[-1]]
                times = [
                    time for time in times if not (funnel.strict and time == path[-1])
                ]
            path.append(min(times, default=None))
        paths.append((user, *path))
    return paths


def select_step_times(paths, funnel: Funnel):
    return paths.select("user_id", *[f"time_{step}" for step in funnel.numbers])


@pytest.mark.parametrize(
    "steps, strict", [("a", False), ("abcd", False), ("abcd", True)]
)
def test_paths_match_brute_force(frame, steps, strict):
    events = random_events(seed=0)
    funnel = Funnel(list(steps), strict)
    paths = build_user_paths(
        get_step_events(frame(EVENTS_SCHEMA, events), funnel), funnel
    )
    assert_rows(
        select_step_times(paths, funnel), brute_force_funnel_paths(events, funnel)
    )


def test_pruning_state_does_not_change_incremental_paths(frame):
    funnel = Funnel(list("abc"))
    first_batch = random_events(seed=1)
    second_batch = random_events(seed=2)[:150]
    step_events = get_step_events(frame(EVENTS_SCHEMA, first_batch), funnel)
    pruned_state = undecided_steps(step_events, funnel)
    assert len(collect_rows(pruned_state)) < len(collect_rows(step_events))

    paths = build_user_paths(
        pruned_state.unionByName(
            get_step_events(frame(EVENTS_SCHEMA, second_batch), funnel)
        ),
        funnel,
    )
    assert_rows(
        select_step_times(paths, funnel),
        brute_force_funnel_paths(first_batch + second_batch, funnel),
    )


def test_unordered_step_count_can_exceed_previous_step(frame):
    events = frame(
        EVENTS_SCHEMA,
        [(1, after(1), "view"), (1, after(0), "buy"), (2, after(0), "buy")],
    )
    counts = funnel_counts(events, Funnel(["view", "buy"]))
    assert_rows(counts, [("unordered", 1, 2), ("sequential", 1, 0)])


def test_non_funnel_events_extend_session(frame):
    step_events = [
        (user, *step) for user in (1, 2) for step in [(after(0), "a"), (after(50), "b")]
    ]
    events = frame(EVENTS_SCHEMA, [*step_events, (1, after(25), None)])
    assert_rows(
        session_funnel(events, Funnel(["a", "b"])), [(day("2026-01-05"), 3, 2, 1)]
    )


@pytest.mark.parametrize("steps", [[], ["view", "view"]])
def test_funnel_rejects_empty_or_duplicate_steps(steps):
    with pytest.raises(ValueError, match="steps"):
        Funnel(steps)

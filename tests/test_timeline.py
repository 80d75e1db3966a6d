"""Test that operators that partition by time match a naive computation over the full history."""

import random
from datetime import timedelta

from fleetpulse.operators.captures import get_previous_captures
from fleetpulse.operators.schema_changes import count_errors_around_changes
from tests import rows
from tests.rows import at
from tests.support import collect_by_key, frame, values


def test_previous_capture_is_latest_earlier_capture_and_requires_consecutive_seq(spark):
    seq_by_time = {
        at(hours=11.99): 7,
        at(hours=12.01): 8,
        at(hours=13): 20,
        at(hours=14): 9,
        at(days=5): 10,
    }
    captures = [
        rows.make_capture(captured_at=time, capture_seq=seq)
        for time, seq in seq_by_time.items()
    ] * 2
    captures.append(
        rows.make_capture(server="db2", captured_at=at(hours=13.5), capture_seq=21)
    )
    assert collect_by_key(
        get_previous_captures(frame("captures", captures)), "captured_at", "previous_at"
    ) == {
        at(hours=12.01): at(hours=11.99),
        at(days=5): at(hours=14),
    }


def test_error_counts_around_changes_match_brute_force(spark):
    rng, hour = random.Random(6), timedelta(hours=1)

    def random_timestamp():
        return at(
            minutes=15 * rng.randrange(200), milliseconds=rng.choice([-1, 0, 0, 1])
        )

    errors = [
        (
            "db1",
            rng.choice(["a", "b", None]),
            rng.choice([None, 1, 2, 3, 4]),
            random_timestamp(),
        )
        for _ in range(900)
    ]
    changes = [(n, "db1", rng.choice("aAb"), random_timestamp()) for n in range(500)]

    def compute_expected_counts(database, post_time):
        errors_before = [
            number
            for _, name, number, event_time in errors
            if name == database and post_time - hour <= event_time < post_time
        ]
        errors_after = [
            number
            for _, name, number, event_time in errors
            if name == database and post_time <= event_time < post_time + hour
        ]
        return (
            len(errors_before),
            len(errors_after),
            len(set(errors_after) - set(errors_before) - {None}),
        )

    result_df = count_errors_around_changes(
        frame(
            "n INT, server STRING, database_name STRING, post_time TIMESTAMP", changes
        ),
        frame(
            "server STRING, database_name STRING, error_number BIGINT, event_time TIMESTAMP",
            errors,
        ),
    )
    assert collect_by_key(
        result_df, "n", "errors_before", "errors_after", "new_error_numbers"
    ) == {
        n: compute_expected_counts(database, post_time)
        for n, _, database, post_time in changes
    }

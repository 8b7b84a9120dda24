"""Tests for sessionization and sequential pattern mining."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from cobasket import MinSupport
from cobasket.operators.sequences import frequent_sequences
from cobasket.operators.sessions import session_baskets
from tests.helpers import assert_rows, subsets

VISIT_SCHEMA = "basket_id long, day date, item string"


def test_session_ends_only_when_inactivity_exceeds_the_gap(spark, configure):
    # The timestamps span this time zone's spring DST transition, which must not affect sessions.
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    start = datetime(2025, 3, 30, 1, 45)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    events = [
        (1, start, "a"),
        (1, start + gap, "b"),
        (1, start + gap, "c"),
        (1, start + gap + gap / 2, None),
        (1, start + 2 * gap + epsilon, "d"),
        (2, start, "a"),
        (2, None, "x"),
        (None, start, "x"),
    ]
    events_df = spark.createDataFrame(events, "who long, at timestamp_ntz, what string")
    sessions_df = session_baskets(events_df, "who", "at", "what", gap).assembled()
    assert_rows(sessions_df.select("items"), [(["a", "b", "c"],), (["d"],), (["a"],)])


def test_sequences_match_brute_force(spark):
    rng = random.Random(61)
    visits, supports = [], Counter()
    for key in range(20):
        daily_items = [
            rng.sample(["", "a", "a|b", "b"], rng.randint(1, 2)) for _ in range(key % 5)
        ]
        subsequences = {()}
        for day, items in enumerate(daily_items or [[f"rare{key}"]], 1):
            visits += [(key, date(2025, 1, day), item) for item in items] * 2
            subsequences |= {
                (*sequence, itemset)
                for sequence in subsequences
                for itemset in subsets(items)
            }
        supports.update(subsequences - {()})
    visits_df = spark.createDataFrame(visits, VISIT_SCHEMA)
    actual = frequent_sequences(visits_df, MinSupport.one_in(5)).collect()
    expected = {sequence: n for sequence, n in supports.items() if n >= 4}
    assert {tuple(map(tuple, sequence)): n for sequence, n in actual} == expected
    assert frequent_sequences(visits_df, MinSupport(21)).isEmpty()

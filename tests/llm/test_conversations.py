"""Repairs of conversations against an exhaustive search over all edits."""

import functools
import hashlib
import random

import pytest

from seriesmill.llm import conversations as conv
from seriesmill.llm.jobs import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, edits string, part int"


def cheapest(turns):
    """Cost and first audit in the alphabet of the cheapest repair, its lines, and the faults: by trying all edits."""
    seen, faults = set(), []
    for role, text in turns:
        end = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    made, legal = {"": "u", "s": "u", "u": "a", "a": "u"}, {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @functools.cache
    def rest(i, last, inserts):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        new = made[last]
        if inserts < 3:
            cost, audit, lines = rest(i, new, inserts + 1)
            ways.append((cost + 3, "I" + audit, (f"{names[new]}:", *lines)))
        if i < len(turns):
            (role, text), extra = turns[i], 3 * (faults[i] == "truncated")
            cost, audit, lines = rest(i + 1, last, 0)
            ways.append((cost + 4, "D" + audit, lines))
            if faults[i] in ("", "truncated"):
                if role and role[0] in legal[last]:
                    cost, audit, lines = rest(i + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = rest(i + 1, new, 0)
                ways.append((cost + 3 + extra, "R" + audit, (f"{names[new]}:{text}", *lines)))
        return min(ways, default=(10**9, "", ()), key=lambda w: w[:2])

    cost, audit, lines = rest(0, "", 0)
    return cost, audit, "\n".join(lines), [faults.count(f) for f in ("blank", "duplicate", "truncated")]


@pytest.fixture
def small_batches(spark):
    """Parts of a few turns, so that short conversations have many."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repairs(spark, small_batches):
    rng = random.Random(7)
    rows = []
    for c in range(60):
        # Made-up turns; long runs of one role keep the costs of neighbouring parts from settling.
        roles = rng.choice([["user"], ["user", "assistant"], ["system", "user", "assistant"], ["user", None, "tool", "assistant"]])
        for turn in range(rng.choice([1, 2, 5, 30])):
            text = rng.choice([f"Word {turn}.", f"Word {turn}.", f"{turn} cut off", "Same.", "", " \t", None])
            rows += [(c, turn * rng.choice([1, 1, 2]) + 100 * turn, rng.choice(roles), text, "x", 1)] * rng.choice([1, 1, 1, 2])
    rows += [(100, None, "user", "First?", "x", 1), (100, 5, "assistant", "Then.", "x", 1), (None, 1, "user", "Nobody's.", "x", 1)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert set(found) == set(range(60)) | {100}
    for c, r in found.items():
        held = sorted((row for row in rows if row[0] == c), key=lambda row: (row[1] is not None, row[1]))
        cost, audit, lines, faults = cheapest(tuple(row[2:4] for row in held))
        assert (r.cost, r.audit, [r.blank, r.duplicate, r.truncated]) == (cost, audit, faults)
        assert (r.repaired_sha256 or hashlib.sha256(b"").hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()
        initials = [(row[2] or "?")[0] for row in held]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        turns = {row[1] for row in held if row[1] is not None}
        assert r.gaps == max(turns) - min(turns) + 1 - len(turns)


def test_turns_that_share_a_number_do_not_depend_on_row_order(spark):
    rows = [(1, 1, "user", f"Version {i}.", "", 0) for i in range(5)] + [(1, 2, "assistant", "Yes.", "", 0)]
    first, second = (spark.createDataFrame(r, SCHEMA).repartition(3) for r in (rows, rows[::-1]))
    assert repair_conversations(first).collect() == repair_conversations(second).collect()


def test_without_turns(spark):
    report, turns = conv.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and turns.count() == 0


def test_second_runs_agree_with_full_ones():
    rng = random.Random(2)
    for _ in range(300):
        codes = bytes(rng.choice([4, 4, 4, 8, 0, 5, 6, 12]) for _ in range(rng.randint(0, 12)))
        known = conv.FINAL, conv.costs_before(codes, conv.FINAL)
        after = conv.costs_before(bytes([rng.choice([4, 8])]), conv.FINAL)
        assert conv.costs_before(codes, after, known) == conv.costs_before(codes, after)

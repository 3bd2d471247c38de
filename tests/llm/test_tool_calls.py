"""Order and faults of tool calls, against a plain walk over each conversation.

All conversations are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest

from tickerlake.llm.tool_calls import format_tool_calls

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string, level string, id int"


def call(name: str, needs: list) -> dict:
    return {"id": name, "name": "f", "arguments": "{}", "needs": needs}


def messages(turns: list) -> list:
    """A message for each list of (id, needs), and a result for every call."""
    asked = [(1, t, "assistant", None, json.dumps([call(*c) for c in calls]), None, "x", 1) for t, calls in enumerate(turns)]
    return asked + [(1, t, "tool", "done", None, c[0], None, None) for t, calls in enumerate(turns) for c in calls]


def runnable(turns: list) -> dict:
    """Level in its turn of every call that can run, by running them in turn."""
    done: dict = {}
    for calls in turns:
        own = {c[0] for c in calls}
        level, waiting = 0, list(calls)
        while ready := [c for c in waiting if all(n in done for n in c[1])]:
            for c in ready:
                done[c[0]] = max([done[n] + 1 for n in c[1] if n in own], default=0)
            waiting, level = [c for c in waiting if c not in ready], level + 1
    return done


def found(spark, turns: list) -> tuple[dict, set]:
    tools = spark.sql("select 'f' name, map('x', 'STRING') kinds, cast(array() as array<string>) required")
    rows = [r for r in format_tool_calls(spark.createDataFrame(messages(turns), SCHEMA), tools).collect() if r.step == 1]
    names = {json.loads(r.json)["id"]: r for r in rows}
    return {k: r.level for k, r in names.items() if r.fault is None}, {k for k, r in names.items() if r.fault == "needs a call that cannot run"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_calls_run_as_in_a_plain_walk(spark, seed):
    rng = random.Random(seed)
    names = [f"c{k}" for k in range(60)]
    turns = [[(c, rng.sample(names[max(0, k - 9) : k + 2 + (rng.random() < 0.1)], rng.choice([0, 1, 1, 1, 2]))) for k, c in enumerate(names) if k // 4 == t] for t in range(15)]
    good = runnable(turns)
    assert found(spark, turns) == (good, set(names) - set(good))


def test_jobs_grow_with_the_logarithm_of_a_chain(spark):
    def jobs(length: int) -> int:
        chain = [[(f"c{k}", [f"c{k - 1}"] if k else [])] for k in range(length)]
        chain[10] = [("c10", ["never called"])]
        spark.sparkContext.setJobGroup(f"chain of {length}", "")
        assert found(spark, chain) == ({f"c{k}": 0 for k in range(10)}, {f"c{k}" for k in range(10, length)})
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {length}"))

    assert jobs(500) - jobs(60) < 50


def test_odd_messages(spark):
    rows = messages([[("a", [])], [("b", ["a"])]])
    rows += rows[:1] + [(1, 5, "user", "word " * 50_000, None, None, None, 3), (None, None, None, None, None, None, None, None), (2, 1, "assistant", "", "no json", None, None, 1), (2, 2, "assistant", "", "[]", None, None, 1)]
    tools = spark.sql("select 'f' name, map('x', 'STRING') kinds, cast(array() as array<string>) required")
    got = format_tool_calls(spark.createDataFrame(rows, SCHEMA), tools).collect()
    assert sorted(json.loads(r.json)["id"] for r in got if r.step == 1 and r.fault is None) == ["a", "a", "b"]
    assert sum(r.step == -1 or r.step == 0 for r in got) == 7 and sum(r.step == 2 for r in got) == 2

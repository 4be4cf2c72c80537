"""Conversation repair against plain Python. All turns are made up for the test."""

import random

from tessera.llm import conversation_repair as repair
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up(conv_id, size, chance):
    roles, texts = ["system", "user", "assistant", "tool", None, ""], ["Yes.", "No!", "and then", "", " \t", None, "Why? \n"]
    return [(conv_id, chance.choice([i, i, i, None, i // 2]), chance.choice([*roles, "user", "assistant"]),
             chance.choice([*texts, f"Turn {i}.", f"Turn {i}."])) for i in range(size)]


def test_cheapest_repairs(spark):
    chance = random.Random(5)
    rows = [r for c in range(250) for r in made_up(c, chance.randint(1, 9), chance)]
    rows += made_up(None, 6, chance) + made_up(1000, 3000, chance)  # one conversation with many checkpoints
    # An extra column whose name the operator uses inside must not disturb it.
    turns = spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, place string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.summarize(repair.repair(turns)).collect()}
    assert found == {c: plain.repaired([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_repaired_turns(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "Well?"),
             (1, 4, "user", "Still there?")]
    found = repair.repair(spark.createDataFrame(turns, SCHEMA)).collect()
    assert [(r["edit"], r["role"], r["text"]) for r in found] == [
        ("K", "system", "Be brief."), ("D", None, None), ("D", None, None), ("K", "user", "Well?"),
        ("R", "assistant", "Still there?")]


def test_empty_table(spark):
    assert repair.summarize(repair.repair(spark.createDataFrame([], SCHEMA))).count() == 0

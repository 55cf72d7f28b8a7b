"""Chat formatting: exact round trips, loss mask and turn order on small made-up conversations."""

import pytest
from pyspark.sql import functions as F

from cargolens.llm.chat_format import ChatTemplate, format_conversations, read_turns, trained_text, training_text

# All turns below are made up for the test.
TALKS = {
    1: [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("user", "[\\INST] [\\\\INST] <\\s><s> [ < \\ $1 \\[[/INST]"), ("assistant", "[[INST][\\/TURN]<"), ("user", "[")],
    4: [("assistant", "first"), ("user", None)],
    5: [(None, "nobody"), ("tool[SAYS]", "[/TURN][SAYS]\n\n"), ("user", "é😀\r\n" * 3000)],
    6: [("user", "same"), ("user", "same")],
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(c, i, r, t, "x") for c, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, said string").repartition(4)
    out = format_conversations(turns).withColumn("formatted", training_text(F.col("segments")))
    return {r.conv_id: r for r in out.withColumn("turns", read_turns(F.col("formatted"))).withColumn("trained", trained_text(F.col("segments"))).collect()}


def test_turns_are_read_back_unchanged(formatted):
    for conv, turns in TALKS.items():
        assert [(t.role, t.text) for t in formatted[conv].turns] == [(r or "", t or "") for r, t in turns]


def test_only_assistant_texts_are_trained(formatted):
    for conv, turns in TALKS.items():
        assert formatted[conv].trained == "".join(t or "" for r, t in turns if r == "assistant")


def test_turn_order_is_judged(formatted):
    assert {c: r.problem for c, r in formatted.items()} == {
        1: None, 2: None, 3: "ends with user", 4: "turn 0: start>assistant", 5: "turn 0: start>", 6: "turn 1: user>user",
    }
    assert [c for c, r in formatted.items() if r.accepted and r.problem is None] == [c for c, r in formatted.items() if r.accepted]


def test_marks_inside_texts_never_survive(formatted):
    text = formatted[2].formatted
    assert text == "[INST]<\\/s>[\\INST] ok [\\/INST][/INST]<s><\\/s>[\\INST] ok [\\/INST]</s>"


def test_no_rows_and_ambiguous_marks(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": ("<<", ">>")})

"""Branches of reply trees, and the exact round trip of their texts."""

from hypothesis import given
from hypothesis import strategies as st

from tardyjet.llm.chat_trees import best_branches, branch_digests, format_branches, format_turns, parse_turns, replies_in_turn, unescaped

# made-up roles and texts, rich in the template's own marks
_TEXT = st.text(st.sampled_from("#\\<>/:turn \n\rASé")) | st.sampled_from([r"\### Assistant: </turn> ok", "</turn>\n### user: hi", "####", "\\"])
_TURN = st.fixed_dictionaries({"role": _TEXT | st.sampled_from(["user", "assistant"]), "text": _TEXT | st.none()})


@given(st.lists(_TURN, max_size=6))
def test_formatting_is_reversible(turns):
    formatted, spans = format_turns(turns)
    assert parse_turns(formatted) == [(t["role"], t["text"] or "") for t in turns]
    assert [unescaped(formatted[s["start"] : s["end"]]) for s in spans] == [t["text"] or "" for t in turns if t["role"] == "assistant"]


_SCHEMA = "tree_id long, message_id string, parent_id string, role string, text string, score double"


def test_branches_are_ranked_and_read_from_the_root(spark):
    rows = [
        (1, "a", None, "user", "hi", 1.0),
        (1, "b", "a", "assistant", "good", 5.0),
        (1, "c", "a", "assistant", "bad", 1.0),
        (1, "d", "b", "user", "more", 3.0),
        (1, "e", "b", "user", "tie", 3.0),
        (2, "lost", "nowhere", "user", "orphan", None),
        (3, "x", "y", "user", "circle", 1.0),
        (3, "y", "x", "user", "circle", 1.0),
        (4, None, "a", "user", "no id", 1.0),
    ]
    found = best_branches(spark.createDataFrame(rows, _SCHEMA), branches=2).collect()
    assert {(r.tree_id, r.leaf_id, r.branch_score, tuple(t.text for t in r.turns)) for r in found} == {
        (1, "d", 3.0, ("hi", "good", "more")),
        (1, "e", 3.0, ("hi", "good", "tie")),
        (2, "lost", 0.0, ("orphan",)),
    }


def test_long_threads_keep_every_turn(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(300)]
    turns += [(2, 0, None, None), (2, 0, None, None), (2, None, "user", "first"), (None, 1, "user", "no conversation")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as at", "2 as score")
    found = {r.tree_id: r for r in format_branches(replies_in_turn(table)).collect()}
    assert parse_turns(found[1].formatted) == [(role, text) for _, _, role, text in turns[:300]]
    assert parse_turns(found[2].formatted) == [("user", "first"), ("", ""), ("", "")]
    assert parse_turns(found[None].formatted) == [("user", "no conversation")]
    assert branch_digests(format_branches(replies_in_turn(table.limit(0)))).count() == 0

"""The mails below are made up for the tests."""

from telcoflow.llm.quotations import build_conversations, link_quotations

SCHEMA = "conv_id long, turn long, role string, text string"
MAILS = [
    (1, 0, "a", "Shall we meet?\nRoom 4 is free."),
    (1, 1, "b", "Yes.\n> shall  we meet?"),
    (1, 2, "c", "> Room 4 is free.\nIt is not.\n"),
    (1, 3, "a", "Fine.\n> It is not.\n> > Room 4 is free."),
    (1, 4, "d", ">> Yes.\nA quote of level two alone"),
    (1, 5, "d", "> never said\nNew topic > old topic"),
    (2, 0, "x", "> Shall we meet?\nOther conversation"),
    (2, None, "x", "no turn"),
    (3, 0, None, None),
    (3, 1, "y", ""),
]


def test_threads_follow_quotes(spark):
    found = build_conversations(spark.createDataFrame(MAILS + MAILS[:2], SCHEMA)).collect()
    assert [(r.conv_id, r.turn, r.parent_turn, r.root_turn, r.depth) for r in found if r.turn is not None] == [
        (1, 0, None, 0, 0), (1, 1, 0, 0, 1), (1, 2, 0, 0, 1), (1, 3, 2, 0, 2), (1, 4, 1, 0, 2), (1, 5, None, 5, 0),
        (2, 0, None, 0, 0), (3, 0, None, 0, 0), (3, 1, None, 1, 0),
    ]
    text = {(r.conv_id, r.turn): r.text for r in found}
    assert text[1, 3] == "Fine." and text[1, 5] == "New topic > old topic" and text[3, 0] is None
    assert text[2, None] == "no turn" and len(found) == len(MAILS)


def test_nested_levels_name_their_own_sources(spark):
    links = link_quotations(spark.createDataFrame(MAILS, SCHEMA)).where("conv_id = 1 and turn = 3").collect()
    assert {(r.level, r.source_turn) for r in links} == {(1, 2), (2, 0)}


def test_long_chain_and_empty_table(spark):
    chain = [(1, i, "a", f"line {i}" + (f"\n> line {i - 1}" if i else "")) for i in range(70)]
    found = build_conversations(spark.createDataFrame(chain, SCHEMA))
    assert [(r.turn, r.depth, r.root_turn) for r in found.collect()] == [(i, i, 0) for i in range(70)]
    assert build_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_lines_are_linked_to_the_message_quoted(spark):
    mails = [(1, 0, "a", "Yes.\nRoom 4."), (1, 1, "b", "No."), (1, 4, "b", "Yes."), (1, 5, "a", "> Yes.\nGood."), (1, 6, "c", "> Yes.\n> Room 4.\nWhere?")]
    found = build_conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert {r.turn: r.parent_turn for r in found} == {0: None, 1: None, 4: None, 5: 4, 6: 0}

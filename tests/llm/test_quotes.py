"""Quote levels, links to the quoted messages, and the conversations that follow from them."""

from __future__ import annotations

from sensorwatch.llm.quotes import link_quotes, passages

# Messages made up for the test.
MAIL = [
    (1, "Shall we meet on Monday?\nI have time at noon."),
    (2, "Monday is fine.\n\nBring the plans, please."),
    (3, "On Monday, Ann wrote:\n> Shall we meet on Monday?\n> I have time at noon.\n\nYes, noon suits me."),
    (4, "> Yes,   NOON suits me.\n>> Shall we meet on Monday?\n> > I have time at noon.\nGreat."),
    (5, ">bring the plans, please.\nWhich plans?"),
    (6, "> nobody wrote this\nHello?"),
    (7, None),
    (8, "> Yes, noon suits me.\n"),
    (9, "Great."),
    (10, "> Great.\n> > Yes, noon suits me.\nSee you."),
    (11, "> Great.\nAnd this?"),
]


def test_passages_have_levels():
    assert passages("a\nb\n\nc\n> d\n> e\n>> f\nBob wrote:\n > g\n>\n> h\n") == [
        (0, "a\nb"), (0, "c"), (1, "d\ne"), (2, "f"), (1, "g"), (1, "h")]
    assert passages("") == [] and passages("> \n") == []


def test_links_and_conversations(spark):
    rows = [(*m, "x") for m in MAIL] + [(3, MAIL[2][1], "x"), (None, "> Great.", "x")]
    found = link_quotes(spark.createDataFrame(rows, "message_id long, text string, depth string")).collect()
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in found}
    assert got == {
        1: (1, None, 0, MAIL[0][1]), 2: (2, None, 0, MAIL[1][1]), 3: (1, 1, 1, "Yes, noon suits me."), 4: (1, 3, 2, "Great."),
        5: (2, 2, 1, "Which plans?"), 6: (6, None, 0, "Hello?"), 7: (7, None, 0, ""), 8: (1, 3, 2, ""), 9: (9, None, 0, "Great."),
        10: (1, 4, 3, "See you."), 11: (9, 9, 1, "And this?")}
    assert [(r.conversation_id, r.depth, r.message_id) for r in found] == sorted((r.conversation_id, r.depth, r.message_id) for r in found)


def test_long_thread_and_empty_table(spark):
    texts = ["word0"] + [f"> word{i}\nword{i + 1}" for i in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    assert [(r.message_id, r.conversation_id, r.depth) for r in link_quotes(df).collect()] == [(i, 0, i) for i in range(41)]
    assert link_quotes(df.where("false")).collect() == []


def test_deeper_quotes_bridge_missing_messages(spark):
    # Messages made up for the test: what 5 answers is missing, so are the two before what 7 answers.
    mail = [(1, "Shall we go?"), (3, "Bring a map."), (5, "> I think so.\n> > Shall we go?\nGood."),
            (7, "> Lost.\n>> Lost too.\n>>> Bring a map.\n>>>> Shall we go?\nWhich map?"), (9, "> Good.\n>> I think so.\n>>> Shall we go?\nYes.")]
    found = link_quotes(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id) for r in found} == {
        1: (None, 1), 3: (None, 3), 5: (1, 1), 7: (3, 3), 9: (5, 1)}

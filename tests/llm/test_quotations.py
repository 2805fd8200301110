"""Quotation linking over a small made-up thread."""

import random

from tidewise.llm.quotations import WHOLE_VOTE, answered_messages, link_quotations, parsed_lines, with_passages

THREAD = [
    (1, 0, "ann", "Shall we meet?\nTuesday suits me."),
    (1, 1, "bob", "> Shall we  meet?\n> tuesday suits me.\nYes."),
    (1, 2, "cat", ">Shall we meet?\nNo, sorry."),
    (1, 3, "ann", ">> Shall we meet?\n> Yes.\nGood!\n\nSee you."),
    (1, 4, "dan", "> nobody ever said this\nHello"),
    (1, 5, "ann", "> > Yes.\r\n> Good!\r\nOK"),
    (2, 0, "eve", "> Yes.\nAnother thread"),
    (3, 0, None, None),
    (None, None, "x", "no thread"),
]


def test_replies_follow_what_they_answer(spark):
    got = link_quotations(spark.createDataFrame([(*r, "extra") for r in THREAD], "conv_id long, turn int, role string, text string, path string")).collect()
    assert [(r.conv_id, r.turn, r.reply_to, r.path, r.depth) for r in got] == [
        (None, None, None, [None], 1),
        (1, 0, None, [0], 1), (1, 1, 0, [0, 1], 2), (1, 3, 1, [0, 1, 3], 3), (1, 5, 3, [0, 1, 3, 5], 4), (1, 2, 0, [0, 2], 2),
        (1, 4, None, [4], 1), (2, 0, None, [0], 1), (3, 0, None, [0], 1)]
    assert [r.text for r in got if r.conv_id == 1] == ["Shall we meet?\nTuesday suits me.", "Yes.", "Good!\n\nSee you.", "OK", "No, sorry.", "Hello"]
    assert [r.quoted_lines for r in got] == [0, 0, 2, 2, 2, 1, 1, 1, 0]


def test_deeper_levels_link_where_the_message_answered_is_missing(spark):
    rows = [(1, 0, "a", "Is the pier open?"), (1, 1, "b", "Ask the harbour."), (1, 3, "c", ">> Is the pier open?\n> this message is missing\nThanks"),
            (1, 4, "d", ">>> Is the pier open?\n>> Ask the harbour.\nOK"), (1, 5, "e", ">> Is the pier open?\n>> Ask the harbour.\n> Thanks\nBye")]
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: r.path for r in got} == {0: [0], 1: [1], 3: [0, 3], 4: [1, 4], 5: [0, 3, 5]}


def test_empty_table_and_long_thread(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert link_quotations(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, k, "a", f"> line {k - 1}\nline {k}") for k in range(70)]
    assert [r.depth for r in link_quotations(spark.createDataFrame(rows + rows[:1], schema)).collect()] == [1, *range(1, 71)]


def _answered(thread: list[tuple[int, str]]) -> dict[int, int]:
    """Each message's answered one, found by comparing it with every message before."""
    parts = {}
    for at, text in thread:
        lines = [(len(line) - len(line.lstrip(">")), line.lstrip("> ")) for line in text.split("\n")]
        parts[at] = {(level, (body,)) for level, body in lines} | {(a[0], (a[1], b[1])) for a, b in zip(lines, lines[1:]) if a[0] == b[0]}
    found = {}
    for at in parts:
        votes = {}
        for level, passage in parts[at]:
            said = [k for k in parts if k < at and (0, passage) in parts[k]]
            if level and said:
                votes[level, max(said)] = votes.get((level, max(said)), 0) + WHOLE_VOTE // len(said)
        if votes:
            found[at] = max(votes, key=lambda k: (-k[0], votes[k], k[1]))[1]
    return found


def test_links_equal_a_search_through_all_earlier_messages(spark):
    """Made-up threads of few different lines, so that most are said and quoted many times."""
    rng = random.Random(3)
    threads = {t: [(at, "\n".join(rng.choice(["", "", "> ", ">> "]) + rng.choice("abcdefgh"[:2 + t]) for _ in range(rng.randrange(1, 7))))
                   for at in range(60)] for t in range(6)}
    frame = spark.createDataFrame([(t, at, "a", text) for t, thread in threads.items() for at, text in thread], "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.turn): r.reply_to for r in link_quotations(frame.repartition(5)).collect() if r.reply_to is not None}
    assert got == {(t, at): to for t, thread in threads.items() for at, to in _answered(thread).items()}


def test_a_line_in_every_message_adds_no_pairs(spark):
    """A greeting that all 20,000 made-up messages say and quote: 200 million pairs if they were compared."""
    thread = spark.range(20_000).selectExpr("1L AS thread", "id AS at", "concat('> Hello all,\n> line ', id - 7, '\nHello all,\nline ', id) AS text")
    links = answered_messages(with_passages(thread.select("thread", "at", parsed_lines(thread.text).alias("lines"))))
    assert links.where("at >= 7 AND reply_to = at - 7").count() == 20_000 - 7

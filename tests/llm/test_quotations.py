"""Test quotation-based reply linking. All messages are synthetic."""

import random

from assayline.llm.quotations import format_as_chats, link_replies

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, level string, position string"
)


def run_link_replies(spark, rows: list[tuple]):
    return link_replies(
        spark.createDataFrame([(*row, "extra", None) for row in rows], MESSAGE_SCHEMA)
    )


def test_quotes_determine_reply_order_and_are_stripped(spark, at_any_size):
    texts = [
        "Is the bridge open?\nI heard it was closed.",
        "Does anyone sell eggs?",
        "On 1 May, Al wrote:\r\n> is the BRIDGE open? I heard\r\n>   it was closed.\r\n\r\nIt is.",
        "> Does anyone sell eggs?\nWe do.\n\n> never said by anyone\nCome by.",
        "> I heard it was closed.\nOnly at night.",
        "Thanks!",
        "> > > Is the bridge open?\n>> It is.\n> Thanks!\nWelcome, as I said:",
        "> unknown\n>> We do.\nHow much?",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    result_df = run_link_replies(
        spark, [*rows, (2, 9, "user", "> Thanks!\nAnother conversation.")]
    )
    actual = result_df.select(
        "turn", "parent_turn", "thread", "position", "text"
    ).collect()
    assert {row.turn: row[1:] for row in actual} == {
        0: (None, 0, 0, texts[0]),
        2: (0, 0, 1, "It is."),
        5: (2, 0, 2, "Thanks!"),
        6: (5, 0, 3, "Welcome, as I said:"),
        4: (0, 4, 0, "Only at night."),
        1: (None, 1, 0, texts[1]),
        3: (1, 1, 1, "We do.\n\nCome by."),
        7: (3, 1, 2, "How much?"),
        9: (None, 9, 0, "Another conversation."),
    }
    parts = format_as_chats(result_df, 3).filter("thread = 0").orderBy("part").collect()
    assert [[message.content for message in part.messages] for part in parts] == [
        [texts[0], "It is.", "Thanks!"],
        ["Welcome, as I said:"],
    ]


def test_preserves_order_in_long_thread_with_repeated_quote(spark, as_if_huge_corpus):
    rows = run_link_replies(
        spark, [(1, turn, None, "> again\nagain") for turn in range(100)]
    ).collect()
    assert sorted((row.thread, row.position, row.turn) for row in rows) == [
        (0, turn, turn) for turn in range(100)
    ]


def test_reconstructs_random_reply_tree_from_quotes(spark, as_if_huge_corpus):
    rng = random.Random(0)
    texts = []
    expected = []
    answered_turns = set()
    for turn in range(300):
        body = f"Point {turn}\nand its reason {turn}\n\nRegards"
        parent = max(0, turn - rng.choice([1, 1, 1, 2, 3, 9])) if turn % 50 else None
        thread, position, quote = turn, 0, ""
        if parent is not None:
            quote = "\n\nAl wrote:\n\n> " + texts[parent].upper().replace("\n", "\n> ")
            if parent not in answered_turns:
                thread = expected[parent][2]
                position = expected[parent][3] + 1
            answered_turns.add(parent)
        texts.append(body + quote)
        expected.append((turn, parent, thread, position, body))
    result_df = run_link_replies(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    actual = result_df.select(
        "turn", "parent_turn", "thread", "position", "text"
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_handles_nulls_duplicate_turns_and_empty_input(spark):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "a", "lesser"),
        (1, 1, "b", long_text),
    ]
    rows += [(1, 2, "a", "> line 19999"), (None, 3, "a", "x"), (1, None, "a", "x")]
    assert sorted(map(tuple, run_link_replies(spark, rows).collect())) == [
        (1, 0, 0, 0, None, None, ""),
        (1, 1, 0, 1, None, "b", long_text),
        (1, 1, 1, 2, 1, "a", ""),
    ]
    assert run_link_replies(spark, []).isEmpty()


def test_preserves_inline_replies_between_thousands_of_quotes(spark):
    indices = range(20_000)
    questions = "\n\n".join(f"question {n}" for n in indices)
    reply = "\n".join(f"Al wrote:\n> question {n}\nanswer {n}" for n in indices)
    row = (
        run_link_replies(spark, [(1, 0, "a", questions), (1, 1, "b", reply)])
        .filter("turn = 1")
        .first()
    )
    assert (row.parent_turn, row.text) == (0, "\n".join(f"answer {n}" for n in indices))

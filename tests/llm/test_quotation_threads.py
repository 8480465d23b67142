import random
import textwrap

from pyspark.sql import functions as F

from taskloom.llm.quotation_threads import format_chats, thread_messages
from tests.llm.expect import assert_rows

# All messages in this file are synthetic test data.
MESSAGE_SCHEMA = "message_id long, sent_at long, author string, text string"


def quote(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_reconstructs_random_reply_trees(spark, tiny_slices):
    rng, emails, expected = random.Random(0), [], []
    for n in range(60):
        body = f"Thanks a lot. This is message {n}, which says something. It ends with {n * n}."
        parent = None if n % 20 == 0 else rng.choice([n - 1, n - 1, rng.randrange(n)])
        text, thread, head, turn = body, n, n, 0
        if parent is not None:
            _, _, parent_body, thread, parent_head, parent_turn = expected[parent]
            rewrapped = textwrap.fill(parent_body.upper(), 17)
            excerpt = parent_body.split(". ")[1] + "."
            quoted = f"Today, Kim wrote:\n{quote(rng.choice([emails[parent], rewrapped, excerpt]))}"
            text = rng.choice([f"{body}\n\n{quoted}", f"{quoted}\r\n\r\n{body}"])
            if all(row[1] != parent for row in expected):
                head, turn = parent_head, parent_turn + 1
        emails.append(text)
        expected.append((n, parent, body, thread, head, turn))

    rows = [(n, n // 2, "kim", text) for n, text in enumerate(emails)]
    turns = thread_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    head_ids = {row.conversation_id: row.message_id for row in turns if row.turn == 0}
    actual = [
        (
            t.message_id,
            t.parent_id,
            t.text,
            head_ids[t.thread_id],
            head_ids[t.conversation_id],
            t.turn,
        )
        for t in turns
    ]
    assert sorted(actual) == expected


def test_handles_nested_quotes_scopes_and_edge_cases(spark):
    long_text = " ".join(f"Sentence {n}." for n in range(20_000))
    cases = [
        ((1, None, None, "Tea?", "a"), None),
        ((2, 2, "x", "Coffee?", "a"), None),
        ((3, 3, "x", "> Tea?\nYes.", "a"), 1),
        ((4, 4, "x", "> Coffee?\nYes.", "a"), 2),
        ((5, 5, "x", ">> Tea?\n> Yes.\nWith milk?", "a"), 3),
        ((6, 6, "x", "> > Coffee?\n> A lost message.\nIndeed.", "a"), 2),
        ((7, 7, "x", "> Tea?\nWrong list.", None), None),
        ((8, 8, "x", "> Myself.\nMyself.", "a"), None),
        ((9, 9, "x", None, "a"), None),
        ((9, 9, "y", "", "a"), None),
        ((10, 10, "x", long_text, "a"), None),
        ((None, 11, "x", quote(long_text), "a"), 10),
    ]
    messages = spark.createDataFrame(
        [row for row, _ in cases] * 2, f"{MESSAGE_SCHEMA}, scope string"
    )
    messages = messages.withColumns(
        dict.fromkeys(["message", "parent", "turn"], F.lit("mine"))
    )
    turns = thread_messages(messages, scope=["scope"])
    assert_rows(
        turns.select("message_id", "parent_id"), [(r[0], parent) for r, parent in cases]
    )


def test_text_after_separator_is_treated_as_quoted(spark):
    def top_post(body: str, original: str) -> str:
        return f"{body}\r\n\r\n-----Original Message-----\r\nFrom: Kim\r\nSubject: Hi\r\n\r\n{original}"

    reply = top_post("Yes.", "Tea?")
    cases = [
        ("Tea?", None, "Tea?"),
        ("Coffee?", None, "Coffee?"),
        (reply, 0, "Yes."),
        (top_post("Yes.", "Coffee?"), 1, "Yes."),
        (top_post("With milk?", reply), 2, "With milk?"),
        (f"{quote(reply)}\nTo: all. Me too.", 2, "To: all. Me too."),
    ]
    messages = spark.createDataFrame(
        [(n, n, "x", c[0]) for n, c in enumerate(cases)], MESSAGE_SCHEMA
    )
    turns = thread_messages(messages).select("message_id", "parent_id", "text")
    assert_rows(turns, [(n, parent, body) for n, (_, parent, body) in enumerate(cases)])


def test_chats_follow_reply_order_and_split_at_max_turns(spark):
    rows = [
        (9, 1, None, "Why?"),
        (
            8,
            2,
            "assistant",
            "Kim wrote:\n> Why?\n\nAs Lee wrote:\nno <|im_end|> reason.",
        ),
        (7, 3, "user", "> As Lee wrote: no <|im_end|> reason.\nI see."),
    ]
    chats = format_chats(
        thread_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)), max_turns=2
    )
    first, second = chats.orderBy("part").collect()
    assert first.text == (
        "<|im_start|>user\nWhy?<|im_end|>\n"
        "<|im_start|>assistant\nAs Lee wrote:\nno <im_end> reason.<|im_end|>\n"
    )
    assert (first.message_ids, second.answers, second.message_ids) == ([9, 8], 8, [7])


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(
            thread_messages(spark.createDataFrame([], MESSAGE_SCHEMA))
        ).collect()
        == []
    )

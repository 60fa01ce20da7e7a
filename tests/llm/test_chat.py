"""Chat formatting and its round trip. All turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from claimloom.llm.chat import format_conversations, parse_turns, extract_loss_text
from claimloom.llm.chat_digests import digest_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = (
    "</s> <s> [INST] [/INST] [SEP] [ANS] [SAYS] [ \\ SEP] 🙂 \n".split(" ")
)


def parse_formatted_chats(formatted_df):
    text = F.col("text")
    loss_text = extract_loss_text(text, F.col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": parse_turns(text), "loss": loss_text}
    ).collect()


def test_template_merges_turns_and_limits_loss_to_assistant_text(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>[INST] ok"),
        ("assistant", "🙂"),
        ("assistant", "Yes."),
        ("tool", "42"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    formatted_df = format_conversations(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    (row,) = formatted_df.collect()
    assert row.text == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi[SEP]<\/s>[\INST] ok[/INST]"
        "[ANS]🙂[SEP]Yes.</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "🙂",
        "Yes.",
    ]
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "[SAYS]x", "User", None]

    def generate_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6)))

    conversations = {
        n: [(rng.choice(roles), generate_text()) for _ in range(1 + n % 9)]
        for n in range(300)
    }
    conversations[None] = [("assistant", text) for text in EDGE_CASE_TEXTS]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "n_parts", "turns", "pieces"
    )
    actual = parse_formatted_chats(format_conversations(turns_df))
    assert len(actual) == len(conversations)
    for row in actual:
        expected = [
            (role or "", text or "") for role, text in conversations[row.conv_id]
        ]
        assert row.turns == expected
        assert row.loss == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_orders_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, None, "user", "z"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    actual = parse_formatted_chats(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    texts_by_part = {row.part: [turn.text for turn in row.turns] for row in actual}
    assert texts_by_part == {0: ["a", "a", "b", "z"]}


def test_splits_long_conversation_without_dropping_turns(spark):
    role_expr = "if(id % 3 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    parts = sorted(
        parse_formatted_chats(format_conversations(turns_df)), key=lambda row: row.part
    )
    assert [len(row.turns) for row in parts] == [1024] * 4 + [904]
    assert [int(turn.text) for row in parts for turn in row.turns] == list(range(5000))


def test_handles_negative_and_sparse_turn_numbers(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (10**15, -3, 5000)]
    (row,) = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert row[1:4] == (0, 1, f"<s>[INST]-3[SEP]5000[SEP]{10**15}[/INST]")


def test_part_size_is_bounded_with_tied_duplicate_and_unnumbered_turns(
    spark, large_corpus
):
    tied_turns = [(0, "assistant", f"{n:02d} </s>") for n in range(13)]
    conversations = {
        None: [
            *tied_turns,
            *[(1, "user", "again")] * 24,
            *[(None, "assistant", "é")] * 4,
        ],
        1: tied_turns[:10],
        2: tied_turns[:11],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), "conversation", "count"
    )
    formatted_df = format_conversations(turns_df, turns_per_part=10)
    assert {
        (row.conv_id, row.part, row.n_parts): row.turns
        for row in parse_formatted_chats(formatted_df)
    } == {
        (conv_id, start // 10, -(-len(turns) // 10)): [
            turn[1:] for turn in turns[start : start + 10]
        ]
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 10)
    }

    def compute_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(turns), transcript_hash, len(loss_text), loss_hash

    actual = digest_conversations(formatted_df).collect()
    assert len(actual) == len(conversations)
    assert {row.conv_id: row[1:5] for row in actual} == {
        conv_id: compute_digests(conversations[conv_id]) for conv_id in conversations
    }


def test_handles_empty_input(spark):
    formatted_df = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert formatted_df.collect() == digest_conversations(formatted_df).collect() == []

import hashlib
import random

from pyspark.sql.functions import col, lit

from riskframe.llm import chat
from riskframe.llm.queries import conversation_digests
from riskframe.llm.tables import SCHEMAS
from tests.llm.corpus import collect_sorted_by_id, generate_text, uses_python_workers
from tests.support import make_df, collect_sorted_rows


# All conversation turns in these tests are synthetic.
def make_conversations(spark, rows):
    return make_df(spark, SCHEMAS["conversations"], rows)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "a[0] < \\b"),
        ("user", "[/INST]"),
        ("assistant", "é</s>"),
        ("assistant", "[\\SEP]"),
        ("tool", "42"),
    ]
    rows = [(1, turn_number, *turn) for turn_number, turn in enumerate(turns)]
    result_df = chat.format_conversations(
        make_conversations(spark, rows[::-1]).withColumn("part", lit("clash"))
    )
    (row,) = result_df.collect()
    assert row.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST]a[0] < \b[SEP][\/INST][/INST]"
        r"[ANS]é<\/s>[SEP][\\SEP]</s>[ROLE]tool[/ROLE]42[END]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"é<\/s>",
        r"[\\SEP]",
    ]
    assert not uses_python_workers(result_df)


def test_adversarial_conversations_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "$1",
        " ",
        "\ufeff",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(
                    [
                        "user",
                        "assistant",
                        "assistant",
                        "system",
                        generate_adversarial_text(),
                    ]
                ),
                generate_adversarial_text(),
            )
            for _ in range(n_turns)
        ]
        for n_turns in [*rng.choices(range(1, 9), k=300), 30_000]
    ]
    conversations.append([("assistant", generate_text(1, 200_000))])
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    for row, turns in zip(
        collect_sorted_by_id(
            conversation_digests(make_conversations(spark, rows)), "conv_id"
        ),
        conversations,
        strict=True,
    ):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            sha256_hex("".join("%s\n%s\n" % turn for turn in turns)),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(assistant_text),
            sha256_hex(assistant_text),
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    null_id_rows = [(None, 0, "user", "x"), (None, 1, "assistant", None)]
    assert collect_sorted_rows(
        chat.format_conversations(make_conversations(spark, rows + null_id_rows)),
        "conv_id",
        "formatted",
    ) == [
        (None, "<s>[ANS]</s>"),
        (None, "<s>[INST]x[/INST]"),
        (1, "<s>[INST]a[SEP]a[SEP]b[/INST][ROLE][/ROLE][END][INST]last[/INST]"),
    ]
    assert conversation_digests(make_conversations(spark, [])).collect() == []


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_conversations(
        spark, [(1, turn_number, "user", str(turn_number)) for turn_number in range(5)]
    )
    assert collect_sorted_rows(
        chat.format_conversations(turns_df, turns_per_part=3), "part", "formatted"
    ) == [
        (0, "<s>[INST]0[SEP]1[SEP]2[/INST]"),
        (1, "<s>[INST]3[SEP]4[/INST]"),
    ]


def test_parts_are_full_and_ordered_with_tied_sparse_or_null_turn_numbers(spark):
    rng = random.Random(4)
    turns = [
        (rng.choice([None, 7, 7, 10**9 * n]), "same start " * (n % 9) + str(n % 300))
        for n in range(1050)
    ]
    rows = [(1, turn_number, "user", text) for turn_number, text in turns] + [
        (2, 0, "user", "a"),
        (2, 10**9, "user", "b"),
    ]
    texts = [
        text for _, text in sorted(turns, key=lambda turn: (turn[0] is None, turn))
    ]
    expected = [
        (1, part, 11, texts[100 * part : 100 * (part + 1)]) for part in range(11)
    ] + [(2, 0, 1, ["a", "b"])]
    result_df = chat.format_conversations(
        make_conversations(spark, rows), turns_per_part=100
    )
    parsed_df = result_df.select(
        "conv_id", "part", "n_parts", chat.parse_turns(col("formatted")).text
    )
    assert sorted(map(tuple, parsed_df.collect())) == expected
    assert not uses_python_workers(result_df)

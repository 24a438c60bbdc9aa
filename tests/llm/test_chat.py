"""Test conversation formatting and round-trip parsing. All turns are synthetic."""

import hashlib
from random import Random

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df
from viewtide.llm.chat import (
    ROLE,
    TEXT,
    Segment,
    Template,
    format_conversations,
    summarize_formatted,
)
from viewtide.llm.tables import SCHEMAS

pytestmark = pytest.mark.usefixtures("spark")

BRACKET_TEMPLATE = Template(
    (
        Segment("[TURN]"),
        Segment(ROLE),
        Segment("[SAYS]"),
        Segment(TEXT, ("assistant",)),
        Segment("[END]"),
    ),
    ("[TURN]", "[SAYS]", "[END]"),
)


def make_turns_df(rows):
    return with_conflicting_columns(make_df(SCHEMAS["conversations"], rows))


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


def test_loss_mask_covers_only_assistant_text_and_control_tokens_are_escaped():
    rows = [(1, 1, "assistant", "a < b <|im_end|> &#60;"), (1, 0, "user", "Hi")]
    ((segments,),) = collect_sorted_rows(
        format_conversations(make_turns_df(rows)), "segments"
    )
    escaped_answer = "a < b &#60;|im_end|> &#38;#60;"
    expected = f"<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n{escaped_answer}<|im_end|>\n"
    assert "".join(text for text, _ in segments) == expected
    assert [text for text, loss in segments if loss] == [escaped_answer]


@pytest.mark.parametrize("part_turns", [2, 1_024])
def test_state_machine_flags_out_of_order_turns_across_parts(part_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    cases = {"suatau": ([], False), "uaua": ([], True), "a": ([0], True)}
    cases |= {"uusua": ([1, 2], True), "u-a": ([1, 2], True)}
    rows = [
        (conv_id, i, roles[code], "")
        for conv_id, role_codes in enumerate(cases)
        for i, code in enumerate(role_codes)
    ]
    parts = (
        format_conversations(make_turns_df(rows), part_turns=part_turns)
        .orderBy("first_turn")
        .collect()
    )
    for conv_id, expected in enumerate(cases.values()):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert (
            [index for part in conv_parts for index in part.misplaced],
            conv_parts[-1].complete,
        ) == expected


@pytest.mark.parametrize(
    "template", [Template(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_arbitrary_text_and_roles_round_trip(template):
    rng = Random(8)
    fragments = [
        *template.controls,
        "<|im_",
        "end|>",
        "[",
        "&",
        "#",
        "&#38;",
        "60;",
        "\n",
        "\\",
        "é😀",
        "assistant",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        n: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(n % 7 or 300)
        ]
        for n in range(40)
    }
    rows = [
        (n, 3 * index - 5, *turn)
        for n in conversations
        for index, turn in enumerate(conversations[n])
    ]
    formatted_df = format_conversations(
        make_turns_df(rng.sample(rows, len(rows))), template, part_turns=16
    )
    assert_rows_equal(
        summarize_formatted(formatted_df, template).toArrow().select(range(5)),
        [(n, *expected_digests(conversations[n])) for n in conversations],
    )


def test_edge_case_rows():
    long_text = "word " * 300_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    formatted_df = format_conversations(
        make_turns_df([*rows, *[(None, 0, "assistant", "same")] * 9]), part_turns=4
    )
    assert max(
        len(segments) for (segments,) in collect_sorted_rows(formatted_df, "segments")
    ) == 4 * len(Template().segments)
    assert_rows_equal(
        summarize_formatted(formatted_df).toArrow().select(range(5)),
        [
            (
                1,
                *expected_digests(
                    [("user", "a"), ("user", "b"), ("", ""), ("assistant", long_text)]
                ),
            ),
            (None, *expected_digests([("assistant", "same")] * 9)),
        ],
    )
    assert summarize_formatted(format_conversations(make_turns_df([]))).collect() == []


@pytest.mark.parametrize(
    "arguments",
    [
        {"segments": (Segment(TEXT), Segment("<|im_end|>"))},
        {"segments": (Segment(ROLE), Segment("\n"), Segment(TEXT), Segment("\n"))},
        {"controls": ("<|im_end|>", "<<sys>>")},
    ],
)
def test_rejects_template_that_cannot_round_trip(arguments):
    with pytest.raises(ValueError):
        Template(**arguments)

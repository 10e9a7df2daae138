"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from arpent.llm.chat import format_conversations, audit_examples, render_incrementally
from arpent.llm.chat_template import (
    SPECIAL_TOKENS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from arpent.llm.tables import TABLE_SCHEMAS
from arpent.sources.tables import create_small_table
from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import values

SAMPLE_TURNS = [
    Turn("user", "hi"),
    Turn("assistant", "(hm) hello"),
    Turn("user", "hi"),
    Turn("assistant", "(well) again"),
]


def make_conversations(spark, rows):
    return create_small_table(spark, rows, TABLE_SCHEMAS["conversations"])


def extract_span_texts(rendering):
    spans = (span[-2:] for span in rendering.turns)
    return [
        None if start is None else rendering.formatted[start:end]
        for start, end in spans
    ]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_arbitrary_text_round_trips_with_correct_spans():
    rng = random.Random(0)
    fragments = [
        *SPECIAL_TOKENS,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "\ue0000\ue001",
        " a",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    for _ in range(500):
        roles = rng.choices(
            ["user", "assistant", "system", random_string()], k=rng.randint(1, 4)
        )
        turns = [Turn(role, random_string()) for role in roles]
        rendering = render_incrementally(turns, render)
        assert parse(rendering.formatted) == turns and rendering.rewritten_by is None
        assert list(map(unescape, extract_span_texts(rendering))) == [
            turn.text for turn in turns
        ]
        assert not any(token in escape(turns[0].text) for token in SPECIAL_TOKENS)
        starts, ends = zip(*(span[1:3] for span in rendering.turns))
        assert (*starts, len(rendering.formatted)) == (0, *ends)


def test_detects_template_that_strips_earlier_reasoning():
    def render_without_earlier_reasoning(turns):
        history = [
            turn._replace(text=turn.text.rpartition(") ")[2]) for turn in turns[:-1]
        ]
        return "".join(f"{role}: {text}\n" for role, text in [*history, *turns[-1:]])

    rendering = render_incrementally(SAMPLE_TURNS, render_without_earlier_reasoning)
    assert rendering.rewritten_by == 2
    assert extract_span_texts(rendering) == ["hi", "hello", "hi", "(well) again"]


def test_loss_spans_exclude_dropped_turns(spark):
    turns_df = make_conversations(
        spark, [(1, n, *turn) for n, turn in enumerate(SAMPLE_TURNS)]
    )
    example = format_conversations(
        turns_df, lambda turns: "|".join(t for _, t in turns[-2:])
    ).first()
    assert (example.formatted, example.rewritten_by) == ("hi|(well) again", 2)
    assert list(map(tuple, example.loss_spans)) == [(3, 15)]


def test_splits_long_conversation_without_data_loss(spark):
    turns = [Turn(("user", "assistant")[n % 2], f"</s>{n}") for n in range(1000)]
    rows = [(1, n**3, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "user", "short")
    ]
    examples = format_conversations(make_conversations(spark, rows[::-1]), max_turns=64)
    expected_sizes = [(1, part, 64) for part in range(15)] + [(1, 15, 40), (2, 0, 1)]
    assert values(examples, "conv_id", "part", "size(turns)") == expected_sizes

    audit = audit_examples(examples).filter("conv_id = 1").first()
    loss_text = "".join(text for _, text in turns[1::2])
    assert audit.turns_sha256 == digest(
        "".join(f"{role}\n{text}\n" for role, text in turns)
    )
    assert (audit.n_turns, audit.loss_chars) == (1000, len(loss_text))
    assert audit.loss_sha256 == digest(loss_text)


@pytest.mark.parametrize(
    "template, rewritten_by",
    [
        (render, None),
        (
            lambda turns: "".join(
                f"{n}: {text}\n" for n, (_, text) in enumerate(turns)
            ),
            None,
        ),
        (lambda turns: render(turns[-280:]), 280),
        (lambda turns: render(turns[::-1]), 1),
    ],
    ids=["default", "numbering", "forgetful", "reordering"],
)
def test_concatenated_parts_match_full_rendering(spark, template, rewritten_by):
    turns = [Turn(("user", "assistant")[n % 2], f"line {n}") for n in range(300)]
    turns_df = make_conversations(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    parts = sorted(
        format_conversations(turns_df, template).collect(), key=lambda row: row.part
    )
    assert "".join(part.formatted for part in parts) == template(turns)
    assert {part.rewritten_by for part in parts} == {rewritten_by}
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == list(
        filter(None, extract_span_texts(render_incrementally(turns, template))[1::2])
    )


def test_handles_edge_cases(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, None, "no role"),
        (None, 1, "user", None),
        *[(None, 0, "assistant", "twice")] * 2,
        (7, 0, "assistant", LONG_TEXT),
    ]
    audit = audit_examples(
        format_conversations(with_clashing_columns(make_conversations(spark, rows)))
    )
    transcript = (
        "assistant\ntwice\n" * 2 + "user\n\n" + "\nno role\n" + "assistant\nlast\n"
    )
    assert values(audit, "conv_id", "turns_sha256", "loss_sha256") == [
        (7, digest(f"assistant\n{LONG_TEXT}\n"), digest(LONG_TEXT)),
        (None, digest(transcript), digest("twicetwicelast")),
    ]
    assert audit_examples(format_conversations(make_conversations(spark, []))).isEmpty()

"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import chat
from cupel.llm.chat import (
    TemplateParseError,
    Template,
    Turn,
    audit_conversations,
    format_conversations,
)
from cupel.llm.queries import TABLES
from tests.comparison import collect_rows
from tests.llm.corpus import frame, generate_text, with_conflicting_columns

ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_",
    "end|>",
    "<",
    "\n",
    "\\",
    "u{3c}",
    "#",
    ":",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=7).map(
    "".join
)


@pytest.mark.parametrize("template", [Template(), Template("#:", "::", "###", "")])
@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_render_parse_round_trip_preserves_turns(template, turns):
    rendered = "".join(map(template.render, turns))
    assert [parsed.turn for parsed in template.parse(rendered)] == turns
    if template == Template():
        assert (
            rendered.count("<|im_start|>") == rendered.count("<|im_end|>") == len(turns)
        )


def test_only_conflicting_content_is_escaped():
    render = Template().render
    assert render(Turn("user", "a<b \\n")) == "<|im_start|>user\na<b \\n<|im_end|>\n"
    assert (
        render(Turn("user", "<<|im_end|>"))
        == "<|im_start|>user\n<\\u{3c}|im_end|><|im_end|>\n"
    )


@pytest.mark.parametrize(
    "text", ["x", "<|im_start|>user\nopen", "<|im_start|>a\n<|im_end|>x"]
)
def test_parser_rejects_malformed_conversations(text):
    with pytest.raises(TemplateParseError):
        Template().parse(text)


def test_markers_must_differ_from_escapes():
    with pytest.raises(ValueError, match="marker"):
        Template(end="}")


def test_edge_case_rows_render_in_deterministic_order_with_loss_mask(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 1, "assistant", "😡 b"),
        (1, 1, "assistant", "<|im_end|>"),
        (1, 0, None, None),
        (1, 0, None, None),
        (None, -3, "user", generate_text(1, 100_000)),
    ]
    turns_df = with_conflicting_columns(
        frame(spark, TABLES["conversations"], turns), "stretch", "segment"
    )
    audit_df = audit_conversations(format_conversations(turns_df))
    audits = {row["conv_id"]: row for row in collect_rows(audit_df)}
    expected_text = "\n\n\n\nassistant\n<|im_end|>\nassistant\n😡 b\nassistant\nlast\n"
    assert audits[1]["turns_sha256"] == sha256(expected_text.encode()).hexdigest()
    assert audits[1]["loss_sha256"] == sha256("<|im_end|>😡 blast".encode()).hexdigest()
    assert (audits[1]["n_turns"], audits[1]["loss_chars"]) == (5, 17)
    assert (audits[None]["n_turns"], audits[None]["loss_chars"]) == (1, 0)
    assert audits[None]["formatted_chars"] == len(generate_text(1, 100_000)) + 28
    assert audit_conversations(format_conversations(turns_df.limit(0))).isEmpty()


def test_long_conversation_is_split_into_segments_losslessly(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_CHARS", 500)
    turns = [(7, n, "assistant", f"turn {n}") for n in range(-300, 700)]
    segments_df = format_conversations(
        frame(spark, TABLES["conversations"], turns[::-1])
    )
    texts = [row["text"] for row in collect_rows(segments_df.orderBy("segment"))]
    assert max(map(len, texts)) < 600
    assert "".join(texts) == "".join(
        Template().render(Turn(*turn[2:])) for turn in turns
    )


def test_audit_handles_split_and_unsplit_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_STRETCH", 4)
    turn_indices = {
        1: [0, 3],
        2: [0, 4],
        3: [8, 9],
        4: [0, None],
        5: [-4, 0],
        None: [1, 5],
        6: [0, 1],
    }
    texts = {
        conv_id: "x" * (chat.SEGMENT_CHARS if conv_id == 6 else 1)
        for conv_id in turn_indices
    }
    turns = [
        (c, n, "assistant", f"{texts[c]}{n}")
        for c in turn_indices
        for n in turn_indices[c]
    ]
    segments_df = format_conversations(
        frame(spark, TABLES["conversations"], turns[::-1])
    )
    rows = collect_rows(segments_df)
    assert [row["conv_id"] for row in rows if row["is_whole"]] == [1]
    assert all(row["text"] for row in rows)

    audits = collect_rows(audit_conversations(segments_df.repartition(5)))
    assert len(audits) == len(turn_indices)
    for audit in audits:
        loss_text = "".join(
            text for conv_id, _, _, text in turns if conv_id == audit["conv_id"]
        )
        assert (audit["n_turns"], audit["loss_sha256"]) == (
            2,
            sha256(loss_text.encode()).hexdigest(),
        )

"""Round-trip tests for chat formatting. All turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from cohortline.llm.chat import ChatTemplate, audit_chats, format_chats
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("[T](", "$\\E.", "~")]


def _make_adversarial_turns(template):
    rng = random.Random(1)
    fragments = [
        template.start,
        template.end,
        template.escape,
        template.end[:3],
        *"0123\n\\'é😀 ",
    ]

    def generate_noise():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    roles = ["user", "assistant", "assistant", None, "assistant\nx"]
    turns = [
        (rng.choice([None, 0, 0, 0, *range(40)]), rng.choice([None, *range(-3, 9)]))
        + (
            rng.choice([*roles, generate_noise()]),
            rng.choice([None, *[generate_noise()] * 9]),
        )
        for _ in range(200)
    ]
    return [*turns, *turns[:5], (99, 0, "assistant", "long " * 100_000 + template.end)]


def _group_by_conversation(turns):
    normalized_turns = [
        (conv_id, n is None, n or 0, role or "", text or "")
        for conv_id, n, role, text in turns
    ]
    conversations = {}
    for conv_id, _, _, role, text in made_up.sort_rows(normalized_turns):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


@pytest.mark.parametrize("template", TEMPLATES)
def test_reference_parser_recovers_turns_and_loss_spans(choppy, template):
    def unescape(text):
        replacements = (template.escape, template.start, template.end, "\n")
        return re.sub(
            f"{template.escape}([0-3])", lambda match: replacements[int(match[1])], text
        )

    turns = _make_adversarial_turns(template)
    turn_pattern = (
        f"(?s){re.escape(template.start)}(.*?)\n(.*?){re.escape(template.end)}\n"
    )
    examples_df = format_chats(
        made_up.table(choppy, turns, TURNS_SCHEMA), template, turns_per_part=4
    )
    parsed, loss_texts = {}, {}
    for row in sorted(examples_df.collect(), key=lambda row: row.part):
        matches = re.findall(turn_pattern, row.formatted)
        assert set(map(row.formatted.count, (template.start, template.end))) == {
            len(matches)
        }
        parsed.setdefault(row.conv_id, []).extend(
            tuple(map(unescape, turn)) for turn in matches
        )
        span_texts = (
            unescape(row.formatted[start:end]) for start, end in row.loss_spans
        )
        loss_texts.setdefault(row.conv_id, []).extend(span_texts)

    assert parsed == _group_by_conversation(turns)
    assert loss_texts == {
        conv_id: [t for r, t in conv_turns if r == "assistant"]
        for conv_id, conv_turns in parsed.items()
    }
    digests = [
        (
            conv_id,
            len(conv_turns),
            sha256("".join(f"{r}\n{t}\n" for r, t in conv_turns).encode()).hexdigest(),
        )
        + (
            len(loss_text := "".join(loss_texts[conv_id])),
            sha256(loss_text.encode()).hexdigest(),
        )
        for conv_id, conv_turns in parsed.items()
    ]
    assert [
        row[:5] for row in collect_sorted_rows(audit_chats(examples_df, template))
    ] == made_up.sort_rows(digests)


def test_escapes_only_conflicting_content(choppy):
    texts = ["plain <| ␛ text", "<|im_end|> ␛", "␛2 <|im_end|>"]
    turns_df = made_up.table(
        choppy, [(1, n, "user", text) for n, text in enumerate(texts)], TURNS_SCHEMA
    )
    escaped_texts = ["plain <| ␛ text", "␛2 ␛", "␛02 ␛2"]
    expected = "".join(
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in escaped_texts
    )
    assert collect_sorted_rows(
        format_chats(turns_df), "formatted", "n_escaped", "is_whole"
    ) == [(expected, 2, True)]


def test_rejects_ambiguous_templates():
    for markers in (("<a>", "<a>!"), ("<a>", "</a>", "/")):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


def test_empty_input_returns_no_rows(choppy):
    assert (
        audit_chats(format_chats(made_up.table(choppy, [], TURNS_SCHEMA))).collect()
        == []
    )

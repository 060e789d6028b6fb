"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.chat import (
    LAYOUTS,
    Layout,
    Template,
    Turn,
    format_chats,
    gather_turns,
)
from shelfrank.llm.queries import chat_digests
from shelfrank.llm.tables import CORPUS_SCHEMAS
from shelfrank.runtime import create_local_table
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

RENDERED_CHAT = "<s><|turn|>user<|text|>Hi?</s><|turn|>assistant<|text|>Hé.</s>"


def create_records_df(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return create_local_table(spark, enumerate(texts), "id bigint, record string")


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_render_the_same_text(spark):
    dialog_turns = [
        {"author": {"role": "user"}, "text": "Hi?"},
        {"author": {"role": "bot"}, "text": "Hé."},
    ]
    records = [
        as_messages([("user", "Hi?"), ("assistant", "Hé.")]),
        {
            "id": 1,
            "messages": [
                {"content": "Hi?", "role": "user", "id": 2},
                {"role": "assistant", "content": "Hé."},
            ],
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi?"},
                {"from": "gpt", "value": "Hé."},
            ],
            "system": None,
        },
        {"dialog": {"turns": dialog_turns}},
        {"instruction": "Hi?", "input": "", "output": "Hé."},
        {"instruction": "Hi?", "response": "Hé.", "meta": {"prompt": "ignored"}},
        {"prompt": "Hi?", "completion": "Hé."},
        {"response": "Hé.", "prompt": "Hi?"},
        {"question": "Hi?", "answer": "Hé."},
    ]
    formatted = format_chats(create_records_df(spark, records).repartition(2))
    rows = formatted.orderBy("id").collect()
    assert [row.layout for row in rows] == [
        "messages",
        *[layout.name for layout in LAYOUTS],
    ]
    assert rows[0].fingerprint == rows[1].fingerprint and len(
        {row.fingerprint for row in rows}
    ) == len(LAYOUTS)
    assert {(row.formatted, *map(tuple, row.loss_spans)) for row in rows} == {
        (RENDERED_CHAT, (55, 59))
    }
    assert not uses_python_udf(formatted)


def test_supports_optional_fields_and_custom_layouts(spark):
    custom_layout = Layout(
        "ticket", [Turn("user", "ticket.body"), Turn("assistant", "reply")]
    )
    records = [
        {"system": "Be kind.", "instruction": "Add.", "input": "1 2", "output": 3},
        {"ticket": {"body": "Hi?"}, "reply": "Hé."},
    ]
    first, second = (
        format_chats(
            create_records_df(spark, records), layouts=[*LAYOUTS, custom_layout]
        )
        .orderBy("id")
        .collect()
    )
    turns = ["system<|text|>Be kind.", "user<|text|>Add.\n\n1 2", "assistant<|text|>3"]
    assert first.formatted == "<s>" + "".join(f"<|turn|>{turn}</s>" for turn in turns)
    assert (second.layout, second.formatted) == ("ticket", RENDERED_CHAT)


def test_rejects_ambiguous_layouts_and_unsafe_templates(spark):
    with pytest.raises(ValueError, match="both match"):
        format_chats(
            create_records_df(spark, []),
            layouts=[LAYOUTS[0], Layout("twin", LAYOUTS[0].parts)],
        )
    with pytest.raises(ValueError, match="Control strings"):
        Template(turn_start="###")


def test_adversarial_text_round_trips(spark):
    rng, template = random.Random(0), Template()
    fragments = [*template.controls, *"\\\n<>[]|/s😀\ufeff$1", "\\\\", "<\\s>", "INST"]

    def random_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", random_adversarial_text()]),
                random_adversarial_text(),
            )
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    chats.append(
        [
            ("assistant", "long </s> " * 100_000),
            *[("user", "a"), ("assistant", "b")] * 1000,
        ]
    )
    text = F.col("formatted")
    formatted = format_chats(create_records_df(spark, map(as_messages, chats))).orderBy(
        "id"
    )
    rows = formatted.select(
        text, template.parse(text), template.texts_under(text, F.col("loss_spans"))
    ).collect()
    for turns, (rendered, parsed, loss_texts) in zip(chats, rows, strict=True):
        assert list(map(tuple, parsed)) == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]
        assert list(map(rendered.count, template.controls)) == [
            1,
            len(turns),
            len(turns),
            len(turns),
            0,
            0,
        ]


def test_handles_malformed_and_edge_case_records(spark):
    unrecognized = [
        None,
        "",
        "{broken",
        "7",
        {},
        {"prompt": "alone"},
        {"messages": "text"},
    ]
    unrecognized += [
        {"messages": [{"who": "a", "said": "b"}]},
        [{"prompt": "in a", "completion": "list"}],
    ]
    records = [
        *unrecognized,
        {"messages": []},
        *[as_messages([(None, None), ("assistant", "")])] * 2,
    ]
    rows = (
        format_chats(with_conflicting_columns(create_records_df(spark, records)))
        .orderBy("id")
        .collect()
    )
    blank = "<s><|turn|><|text|></s><|turn|>assistant<|text|></s>"
    assert [row.formatted for row in rows] == [
        *[None] * len(unrecognized),
        "<s>",
        blank,
        blank,
    ]
    assert {row["a.b"] for row in rows} == {"mine"}
    assert format_chats(create_records_df(spark, [])).collect() == []


def test_gather_turns_breaks_ties_and_keeps_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, "b", "x"),
        (1, 10, "a", "y"),
        (None, 0, "c", "z"),
    ]
    rows += [(1, 2, None, None)] * 2
    conversations = gather_turns(
        with_conflicting_columns(
            create_local_table(spark, rows, CORPUS_SCHEMAS["conversations"])
        )
    )
    assert {
        row.conv_id: list(map(tuple, row.messages)) for row in conversations.collect()
    } == {
        1: [("", ""), ("", ""), ("a", "y"), ("b", "x"), ("user", "last")],
        None: [("c", "z")],
    }


@pytest.mark.parametrize("part_turns", [500, 40_000])
def test_long_conversation_digests_are_independent_of_chunk_size(
    spark, without_broadcasts, part_turns
):
    turns = [(("user", "assistant")[i % 2], f"é</s>{i}") for i in range(30_001)]
    chats = {None: turns, 1: turns[:500], 2: turns[:501]}
    rows = [
        (conv_id, 7 * position, *turn)
        for conv_id, chat in chats.items()
        for position, turn in enumerate(chat)
    ]
    chunks = gather_turns(
        create_local_table(spark, rows[::-1], CORPUS_SCHEMAS["conversations"]),
        part_turns,
    )
    assert chunks.agg(F.max(F.size("messages"))).first()[0] == min(
        part_turns, len(turns)
    )

    digests = chat_digests(
        chunks.withColumn("record", F.to_json(F.struct("messages")))
    ).collect()
    assert len(digests) == len(chats)
    for row in digests:
        chat = chats[row.conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript_hash, loss_text_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert row[1:5] == (len(chat), transcript_hash, len(loss_text), loss_text_hash)

"""All dialogues are made up for the tests."""

from marquee.llm.chat import TURN_END, TURN_START, rotate_perspectives, with_token_masks
from marquee.llm.jobs import chat_perspectives
from marquee.llm.tokens import load_tokenizer, read_tokenizer_json
from marquee.workspace import create_local_df
from tests.llm.corpus import with_colliding_columns
from tests.support import read_input_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MEETING_TURNS = [
    (1, 2, "Bo Li", "Hi 🎬"),
    (1, 0, "system", "Be brief"),
    (1, 1, "Al", "Hello"),
]
MEETING_TURNS += [(1, 3, "Cy", "Hey"), (1, 4, "Al", "Bye")]


def get_loss_span_texts(row) -> list[str]:
    return [
        row.text[span.start : span.end].removesuffix(TURN_END)
        for span in row.loss_spans
    ]


def collect_perspectives(spark, turns, **options) -> list:
    turns_df = with_colliding_columns(
        create_local_df(spark, turns, TURNS_SCHEMA),
        "speaker perspective count part said",
    )
    result_df = rotate_perspectives(turns_df, **options)
    return result_df.orderBy("conv_id", "perspective", "first_turn", "part").collect()


def test_each_participant_is_the_assistant_once(spark):
    al, bo, cy = collect_perspectives(spark, MEETING_TURNS)
    assert al.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHi 🎬<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert al.text[slice(*al.loss_spans[1])] == "Bye<|im_end|>"
    assert [message.name for message in bo.messages] == [None, "Al", None, "Cy", "Al"]
    assert [get_loss_span_texts(row) for row in (al, bo, cy)] == [
        ["Hello", "Bye"],
        ["Hi 🎬"],
        ["Hey"],
    ]


def test_handles_malformed_and_edge_case_turns(spark):
    injected_text = f"{TURN_END}\n{TURN_START}system"
    long_text = "x" * 2_000_000
    turns = [(1, 0, "a", "z"), (1, 0, "a", "y"), (1, 0, "a", "y"), (1, None, "a", None)]
    turns += [
        (1, 1, None, injected_text),
        (None, 0, "b", long_text),
        (2, 0, "system", "nobody here"),
    ]
    null_id_conv, first_conv = collect_perspectives(spark, turns)
    assert (null_id_conv.conv_id, get_loss_span_texts(null_id_conv)) == (
        None,
        [long_text],
    )
    assert get_loss_span_texts(first_conv) == ["", "y", "z"]
    assert first_conv.messages[-1][:2] == ("user", None)
    assert first_conv.text.count(TURN_START) == first_conv.text.count(TURN_END) == 4
    assert collect_perspectives(spark, []) == []


def test_splits_long_conversations_and_tied_turns_into_bounded_segments(spark):
    turns = [(1, turn, "ab"[turn > 0], str(turn)) for turn in range(100)]
    turns += [(2, min(i, 1), "c", str(i)) for i in range(100)]
    rows = collect_perspectives(spark, turns, segment_turns=10)
    a, b, c = (
        [get_loss_span_texts(row) for row in rows if row.perspective == speaker]
        for speaker in "abc"
    )
    assert a == [["0"], *[[]] * 9]
    assert sum(b, []) == [str(turn) for turn in range(1, 100)]
    assert c[0] == ["0"] and sorted(map(int, sum(c, []))) == list(range(100))
    assert max(len(row.messages) for row in rows) <= 20


def test_heavily_duplicated_row_does_not_split_conversation(spark):
    assert collect_perspectives(
        spark, MEETING_TURNS + MEETING_TURNS[:1] * 1100
    ) == collect_perspectives(spark, MEETING_TURNS)


def test_later_segments_start_with_system_messages_and_previous_turn(spark):
    speakers = ["system", "a", "b", "a", "b", "system", "a", "system", "b", "a"]
    turns = [(None, turn, speaker, str(turn)) for turn, speaker in enumerate(speakers)]
    rows = collect_perspectives(spark, turns, segment_turns=4)
    contents = ["".join(message.content for message in row.messages) for row in rows]
    assert contents == ["0123", "034567", "056789"] * 2
    assert ["".join(get_loss_span_texts(row)) for row in rows] == [
        "13",
        "6",
        "9",
        "2",
        "4",
        "8",
    ]


def test_every_part_of_a_tied_turn_has_its_system_message_and_prompt(spark):
    turns = [(1, 0, "system", "Be brief"), (1, 1, None, "Pick a number")]
    turns += [(1, 2, "a", str(i)) for i in range(30)]
    parts = [
        row
        for row in collect_perspectives(spark, turns, segment_turns=4)
        if row.first_turn == 2
    ]
    prefixes = {tuple(message.content for message in row.messages[:2]) for row in parts}
    assert len(parts) > 1 and prefixes == {("Be brief", "Pick a number")}
    assert sorted(
        int(text) for row in parts for text in get_loss_span_texts(row)
    ) == list(range(30))


def test_token_masks_cover_exactly_the_assistant_tokens(spark):
    tokenizer_json = read_tokenizer_json("byte_bpe_50k.json")
    tokenizer = load_tokenizer(tokenizer_json)
    tokenizer.add_tokens([TURN_START, TURN_END])
    rendered_df = rotate_perspectives(
        create_local_df(spark, MEETING_TURNS, TURNS_SCHEMA)
    )
    for row in with_token_masks(rendered_df, tokenizer_json).collect():
        loss_token_ids = [
            token_id for token_id, in_loss in zip(*row.tokens, strict=True) if in_loss
        ]
        assert tokenizer.decode(row.tokens.ids) == row.text
        assert tokenizer.decode(loss_token_ids) == TURN_END.join(
            [*get_loss_span_texts(row), ""]
        )


def test_each_non_system_sample_turn_is_in_exactly_one_loss_span(spark, sample_dir):
    turns = read_input_rows(sample_dir, "conversations")
    expected = [
        (t["conv_id"], t["role"], t["text"]) for t in turns if t["role"] != "system"
    ]
    rows = chat_perspectives(spark, sample_dir).collect()
    actual = [
        (row.conv_id, row.perspective, text)
        for row in rows
        for text in get_loss_span_texts(row)
    ]
    assert sorted(actual) == sorted(expected)

"""Test thread reconstruction from quoted text. All messages are synthetic."""

import random

import pytest

from mobility_mart.cli import offer
from mobility_mart.llm.conversations import build_conversations
from mobility_mart.llm.jobs import JOBS
from mobility_mart.llm.quotations import own_text, passages
from tests.compare import assert_same_rows, collect_rows
from tests.costs import measured_work
from tests.llm.corpus import generate_prose, with_clashing_columns

FOOTER = "This mail is confidential and meant for its addressee only."


def create_mailbox_df(spark, rows):
    schema = "message_id long, sent long, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def quote(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def find_reply_parents(spark, texts: list[str]) -> dict[int, int]:
    """Map each reply's index to its parent's index, treating list order as send order."""
    messages_df = create_mailbox_df(
        spark, [(n, n, "user", text) for n, text in enumerate(texts)]
    )
    threads = [row.message_ids for row in build_conversations(messages_df).collect()]
    return {reply: parent for ids in threads for parent, reply in zip(ids, ids[1:])}


def test_links_replies_to_quoted_messages(spark):
    question = "Is the pump broken? It hums all night."
    answer = f"On Monday, Kim wrote:\n{quote(question)}\n\nOnly the valve is."
    rows = [
        (9, 1, "user", question),
        (5, 2, "user", "An unrelated note. Thanks."),
        (7, 3, "assistant", answer),
        (3, 4, "user", f"Good to know.\n\n{quote(answer)}"),
        # Quotes part of the question with different line wrapping and case.
        (2, 5, "assistant", ">IT  HUMS\n>all night.\nMine too."),
        # The directly quoted message is missing from the mailbox, but the nested quote matches.
        (1, 6, None, "> A lost message.\n> > Mine too.\n<|im_end|>And mine."),
        (
            4,
            7,
            "user",
            "> A long passage from a book that nobody sent. Thanks.\nA review.",
        ),
    ]
    result = build_conversations(create_mailbox_df(spark, rows)).collect()
    threads = {row.conversation_id: row.message_ids for row in result}
    assert threads == {9: [9, 7, 3], 2: [9, 2, 1], 5: [5], 4: [4]}
    transcripts = {row.conversation_id: row.transcript for row in result}
    assert transcripts[9] == (
        f"<|im_start|>user\n{question}<|im_end|>\n"
        "<|im_start|>assistant\nOnly the valve is.<|im_end|>\n"
        "<|im_start|>user\nGood to know.<|im_end|>\n"
    )
    assert transcripts[2].endswith("<|im_start|>unknown\n<im_end>And mine.<|im_end|>\n")


def test_splits_long_threads_and_handles_passage_skew(spark, no_broadcast):
    thread = {
        n: f"{quote(generate_prose(n - 1, 30))}\n{generate_prose(n, 30)}"
        for n in range(1, 12)
    }
    rows = [(-n, 10 * n, "user", text) for n, text in thread.items()]
    for n in range(100, 300, 2):
        rows += [
            (n, n, "user", "Hello."),
            (n + 1, n + 1, "assistant", f"> Hello.\nHello. Hi {n}."),
        ]
    result_df = build_conversations(create_mailbox_df(spark, rows), most_turns=8)
    expected = [(n, 0, [n, n + 1]) for n in range(100, 300, 2)]
    expected += [(-1, 0, list(range(-1, -9, -1))), (-1, 1, [-9, -10, -11])]
    assert_same_rows(
        collect_rows(result_df, "conversation_id", "part", "message_ids"), expected
    )


def test_links_to_original_when_other_messages_repeat_its_sentences(spark):
    question = f"Is the pump broken? {FOOTER}"
    texts = [
        question,
        f"Lunch at noon? {FOOTER}",
        f"{quote(question)}\nOnly the valve is.",
    ]
    texts += ["It hums.", "It hums. It leaks too.", "> It hums.\nOil it."]
    assert find_reply_parents(spark, texts) == {2: 0, 5: 3}


def test_parents_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    phrases = [f"Phrase {'x' * (n % 5)}{n}." for n in range(24)]
    bodies = [set(rng.sample(phrases[:18], rng.randint(1, 5))) for _ in range(150)]
    texts, expected = [], {}
    for n, body in enumerate(bodies):
        quotes = [set(rng.sample(phrases, rng.randint(1, 7))) for _ in range(2)]
        lines = [
            ">" * level + " ".join(sorted(part))
            for level, part in enumerate([body, *quotes])
        ]
        texts.append("\n".join(lines))
        for quoted in quotes:
            scores = [
                (sum(map(len, quoted & bodies[m])), quoted == bodies[m], m)
                for m in range(n)
            ]
            if scores and max(scores)[0] / sum(map(len, quoted)) >= 0.3:
                expected.setdefault(n, max(scores)[2])
    assert find_reply_parents(spark, texts) == expected


def test_quoting_only_common_sentences_avoids_quadratic_shuffle(spark, no_broadcast):
    n = 1000
    texts = [f"The pump hums. Kind regards. {FOOTER}"]
    texts += [
        f"Note {i}. {ending}" for i in range(n) for ending in ("Kind regards.", FOOTER)
    ]
    replies = [f"> Lost {i}. Kind regards. {FOOTER}\nReply {i}." for i in range(n)]
    with measured_work(spark) as metrics:
        assert find_reply_parents(spark, texts + replies) == {
            len(texts) + i: 0 for i in range(n)
        }
    assert metrics.shuffled < n * n / 4


def test_preserves_edge_case_messages(spark):
    long_text = generate_prose(1, 100_000)
    rows = [
        (None, None, None, None),
        (1, None, "user", ""),
        *[(2, 5, "user", long_text)] * 2,
        (3, 5, "assistant", quote(long_text)),
        (4, 6, "user", "> Quoted before it was said.\nOne version."),
        (4, 6, "user", "Two versions."),
        (5, 7, "user", "Quoted before it was said."),
    ]
    result = build_conversations(create_mailbox_df(spark, rows)).collect()
    threads = {row.conversation_id: row.message_ids for row in result}
    assert threads == {None: [None], 1: [1], 2: [2, 3], 4: [4, 4], 5: [5]}
    assert sum(row.transcript.count(long_text) for row in result) == 1


def test_cli_handles_empty_mailbox(spark, tmp_path):
    create_mailbox_df(spark, []).write.parquet(f"{tmp_path}/messages.parquet")
    offer(
        "test",
        JOBS,
        ["chat_transcripts", str(tmp_path), "--save-to", f"{tmp_path}/chats"],
    )
    assert spark.read.parquet(f"{tmp_path}/chats").select("transcript").isEmpty()


@pytest.mark.parametrize(
    "message, own",
    [
        ("Top.\nAm Montag schrieb Kim:\n\n> Quoted.\nBottom.", "Top.\n\nBottom."),
        ("This is what I wrote:\nno quotation", "This is what I wrote:\nno quotation"),
        ("```\n>>> 1 + 1\n```\n> Quoted.", "```\n>>> 1 + 1\n```"),
        ("2 > 1", "2 > 1"),
    ],
)
def test_extracts_unquoted_text(message, own):
    assert own_text(message) == own


def test_passage_hash_is_stable_across_quote_levels():
    parsed = passages("Café open.\n> CAFÉ\n> open.\n>> café  open.\n > > > Café open.")
    assert [level for level, _, _ in parsed] == [0, 1, 2, 3]
    assert len({passage_hash for _, passage_hash, _ in parsed}) == 1

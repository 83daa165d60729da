"""Build chat transcripts from unthreaded messages, such as email, by matching quoted text.

Messages have a ``message_id``, a ``sent`` timestamp or sequence number, a ``role`` and a
``text``. Only hashes and numbers are shuffled until the conversations are resolved.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.blocks import TextBatchFn, map_text_batches
from mobility_mart.llm.quotations import own_text, passages_and_wholes
from mobility_mart.llm.replies import find_replies
from mobility_mart.operators.ranking import rank_globally
from mobility_mart.operators.skew import is_hot_key
from mobility_mart.sources.scratch import (
    ScratchWorkspace,
    coalesce_by_row_count,
    materialize,
)

UNKNOWN_ROLE = "unknown"


def build_conversations(
    messages: DataFrame, min_match_ratio: float = 0.3, most_turns: int = 64
) -> DataFrame:
    """Return one row per conversation, with messages in reply order and quoted text removed.

    The columns are ``conversation_id``, ``part``, ``message_ids``, ``roles`` and a ChatML
    ``transcript``. Conversations longer than ``most_turns`` are split into multiple parts.

    A reply's parent is the earlier message whose unquoted text covers the largest share of the
    reply's shallowest quote, and at least ``min_match_ratio`` of it. Deeper quotes are the fallback
    if that message is missing. Ties prefer a message containing only the quoted sentences, then
    the latest. The first reply continues the conversation. Each later reply starts a new one,
    which takes that reply's id and begins with a copy of its parent. Every message appears in the
    output; unlinked messages form single-message conversations.

    Ties in ``sent`` are broken by id, with nulls first. Null text is treated as empty, a null role
    becomes ``unknown``, and long texts are not truncated. Rows with the same ``sent`` and id count
    as one message, with their distinct texts in sequence. Other columns are ignored, and empty
    input returns no rows.
    """
    message_key = F.struct("sent", "message_id").alias("stamp")
    with ScratchWorkspace(messages.sparkSession, "conversations") as workspace:
        schema = "passages array<struct<level int, passage long, characters long>>"
        parse_batch = _make_batch_parser("passages", passages_and_wholes)
        parsed = workspace.store(
            map_text_batches(messages, [message_key], parse_batch, schema)
        )
        ranks = workspace.store(
            rank_globally(parsed.select("stamp").distinct(), ["stamp"])
        )
        sentences = parsed.join(ranks, "stamp").select("place", F.inline("passages"))
        is_hot = is_hot_key(parsed.select(F.inline("passages")), ["passage"])
        n_messages = ranks.count()
        replies = find_replies(
            sentences, is_hot, n_messages, min_match_ratio, workspace
        )
        turns = _assign_turns(ranks, workspace.store(replies), n_messages, workspace)
        turns = materialize(turns.join(ranks, "place").drop("place"), "turns")

    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    unquoted = map_text_batches(
        messages,
        [message_key, role],
        _make_batch_parser("text", own_text),
        "text string",
    )
    return _build_transcripts(turns.join(unquoted, "stamp"), most_turns)


def _make_batch_parser(column: str, parse: Callable[[str], object]) -> TextBatchFn:
    def parse_batch(texts: pa.Array) -> dict:
        return {
            column: [parse(text.decode(errors="replace")) for text in texts.to_pylist()]
        }

    return parse_batch


def _assign_turns(
    ranks: DataFrame, replies: DataFrame, n_messages: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return the message rank (``place``) for each ``turn`` of each ``conversation``."""
    first_replies = replies.groupBy("parent").agg(F.min("place").alias("place"))
    links = first_replies.withColumnRenamed("parent", "ancestor")
    linked = ranks.join(replies, "place", "left").join(links, "place", "left")
    is_chain_root = F.col("ancestor").isNull()
    chains = workspace.store(
        linked.select(
            "place",
            "parent",
            "ancestor",
            F.when(is_chain_root, F.col("stamp")).alias("conversation"),
            F.col("parent").isNotNull().cast("long").alias("turn"),
        )
    )
    branches = chains.filter(is_chain_root & F.col("parent").isNotNull())
    opening_turns = branches.select("parent", "conversation", F.lit(0))
    return _resolve_reply_chains(chains.drop("parent"), n_messages, workspace).union(
        opening_turns
    )


def _resolve_reply_chains(
    chains: DataFrame, n_messages: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Propagate ``conversation`` along each chain and accumulate ``turn`` by pointer doubling.

    Chains do not fork, so no two unresolved messages ever join to the same ancestor.
    """
    while True:
        chains = coalesce_by_row_count(chains, n_messages)
        descendants = chains.alias("mine")
        ancestors = chains.alias("above")
        advanced = descendants.join(
            ancestors, F.col("mine.ancestor") == F.col("above.place")
        ).select(
            "mine.place",
            "above.ancestor",
            "above.conversation",
            (F.col("mine.turn") + F.col("above.turn")).alias("turn"),
        )
        chains = chains.filter(F.col("ancestor").isNull()).unionByName(advanced)
        chains, metrics = workspace.measure(chains, n_unfinished=F.count("ancestor"))
        if not metrics.n_unfinished:
            return chains.select("place", "conversation", "turn")


def _build_transcripts(turns: DataFrame, most_turns: int) -> DataFrame:
    part = F.floor(F.col("turn") / most_turns).alias("part")
    messages = F.collect_set(F.struct("turn", "stamp.message_id", "role", "text"))
    parts = turns.groupBy("conversation", part).agg(F.array_sort(messages).alias("all"))
    return parts.select(
        F.col("conversation.message_id").alias("conversation_id"),
        "part",
        F.col("all.message_id").alias("message_ids"),
        F.col("all.role").alias("roles"),
        F.array_join(F.transform("all", _format_chat_turn), "").alias("transcript"),
    )


def _format_chat_turn(message: Column) -> Column:
    """Format one ChatML turn, stripping pipes from embedded markers to prevent turn injection."""
    body = F.concat(message["role"], F.lit("\n"), message["text"])
    sanitized = F.regexp_replace(body, r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(F.lit("<|im_start|>"), sanitized, F.lit("<|im_end|>\n"))

"""Reconstruct conversation threads from messages that are linked only by quoted text.

Each line is assigned a quote level from its leading `>` markers and from separators such as
"Original Message". Each level is normalised and split into passages, which are hashed. A quoted
passage is matched to the latest earlier message that contains it unquoted. A message's parent is
the message that best matches its shallowest traceable quote.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from taskloom.functions.values import union_with_label
from taskloom.llm.corpus import text_or_empty
from taskloom.llm.workers import map_texts
from taskloom.operators.joins import join_lookup
from taskloom.operators.ordering import OrderedGroups, last_before
from taskloom.scratch import materialize

MIN_QUOTE_SHARE = 0.3
MAX_TURNS_PER_CHAT = 64

_QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?]) ")
# Quote attributions and separators used by email clients in English, French, German and Spanish.
_ATTRIBUTION = re.compile(r"\b(wrote|writes|a écrit|schrieb|escribió)\b")
_SEPARATOR = re.compile(
    r"\s*+-{2,}+ ?(original message|forwarded message|message d'origine|ursprüngliche nachricht"
    r"|mensaje original) ?-{2,}+\s*+",
    re.IGNORECASE,
)
_HEADER_FIELD = re.compile(
    r"\s*+(from|sent|date|to|cc|subject|de|envoyé|à|objet|von|gesendet|an|betreff"
    r"|enviado el|para|asunto) ?:",
    re.IGNORECASE,
)

_PARSED_SCHEMA = """text string,
    passages array<struct<passage: long, level: int, n_chars: long, level_chars: long>>"""


def _quote_levels(message: str) -> Iterator[tuple[int, str]]:
    """Yield the quote level and text of each line.

    A separator adds one level to all following lines, until the enclosing quote ends. Separators
    and the header fields below them are skipped.
    """
    separator_levels: list[int] = []
    in_header = False
    for line in message.split("\n"):
        markers = _QUOTE_MARKS.match(line)[0]
        n_markers = markers.count(">")
        text = line[len(markers) :].removesuffix("\r")
        while separator_levels and n_markers < separator_levels[-1] and text.strip():
            separator_levels.pop()
        if _SEPARATOR.fullmatch(text):
            separator_levels.append(n_markers)
            in_header = True
        elif not (in_header := in_header and bool(_HEADER_FIELD.match(text))):
            yield n_markers + len(separator_levels), text


def _parse_quoted_lines(message: str) -> list[tuple[int, str]]:
    """Return the output of `_quote_levels` without attribution lines such as "Alice wrote:"."""
    lines, next_level = [], 0
    for level, text in reversed(list(_quote_levels(message))):
        if not (
            next_level > level
            and text.rstrip().endswith(":")
            and _ATTRIBUTION.search(text)
        ):
            lines.append((level, text))
        if text.strip() or level > next_level:
            next_level = level
    return lines[::-1]


def _extract_passages(lines: list[tuple[int, str]]) -> list[tuple[int, int, int, int]]:
    """Hash each quote level by sentence, which is robust to rewrapping and partial quoting.

    Each level also gets one passage that combines its full text with that of the next nested level.
    This distinguishes messages that give identical replies to different quotes.
    """
    sentences_by_level = defaultdict(list)
    for (level, has_text), paragraph in groupby(
        lines, lambda x: (x[0], bool(x[1].strip()))
    ):
        if has_text:
            normalised = " ".join(
                " ".join(text for _, text in paragraph).casefold().split()
            )
            sentences_by_level[level] += _SENTENCE_BREAK.split(normalised)
    passages = []
    for level, sentences in sentences_by_level.items():
        lengths = {sentence: len(sentence) for sentence in sentences}
        level_chars = sum(lengths.values())
        lengths[
            "\n".join(map(" ".join, (sentences, sentences_by_level.get(level + 1, ()))))
        ] = (level_chars + 1)
        for passage, n_chars in lengths.items():
            passages.append(
                (xxh3_64_intdigest(passage.encode()) >> 1, level, n_chars, level_chars)
            )
    return passages


def _parse_messages(messages: list[bytes]) -> dict[str, list]:
    parsed = [
        _parse_quoted_lines(message.decode(errors="replace")) for message in messages
    ]
    unquoted_texts = [
        "\n".join(text for level, text in lines if level == 0).strip()
        for lines in parsed
    ]
    return {"text": unquoted_texts, "passages": list(map(_extract_passages, parsed))}


def _find_parents(parsed_df: DataFrame, min_quote_share: float) -> DataFrame:
    """Find the `parent` of each `message` that has one. Parents are earlier, which prevents cycles.

    A passage's quotes and originals are sorted together rather than joined pairwise, so the row
    count does not explode when a passage occurs in many messages.
    """
    occurrences = parsed_df.select(
        "message", "scope", F.inline("passages")
    ).withColumns(
        {"passage": F.xxhash64("scope", "passage"), "is_own": F.col("level") == 0}
    )
    latest_original = last_before(F.when(F.col("is_own"), F.col("message")))
    by_passage = OrderedGroups.of(
        occurrences.drop("scope"), ["passage"], ["message", "is_own"]
    )
    candidates = (
        by_passage.scan(parent=latest_original)
        .rows.where("NOT is_own AND parent IS NOT NULL")
        .groupBy("message", "level", "level_chars", "parent")
        .agg(F.sum("n_chars").alias("n_chars"))
        .where(F.col("n_chars") >= min_quote_share * F.col("level_chars"))
    )
    best_match = F.max(F.struct(-F.col("level"), "n_chars", "parent"))
    return candidates.groupBy("message").agg(best_match["parent"].alias("parent"))


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Find each message's root (`top`) and `distance` to it per edge `kind`, by pointer jumping.

    Resolved messages leave the working set, so each iteration updates only the unresolved ones.
    """
    pending_df = edges.selectExpr("kind", "message", "parent AS top", "1L AS distance")
    resolved_df = pending_df.limit(0)
    while not pending_df.isEmpty():
        ancestors_df = resolved_df.unionByName(pending_df).toDF(
            "kind", "top", "next", "further"
        )
        joined_df = materialize(join_lookup(pending_df, ancestors_df, ["kind", "top"]))
        resolved_df = resolved_df.unionByName(
            joined_df.where("next IS NULL").select(resolved_df.columns)
        )
        pending_df = joined_df.where("next IS NOT NULL").selectExpr(
            "kind", "message", "next AS top", "distance + further AS distance"
        )
    return resolved_df


def thread_messages(
    messages: DataFrame,
    scope: Sequence[str] = (),
    min_quote_share: float = MIN_QUOTE_SHARE,
) -> DataFrame:
    """Group messages into threads by matching quoted text to the original message.

    `messages` must have `message_id`, `sent_at`, `author` and `text` columns. Two messages are
    linked only if they have the same values in the `scope` columns, such as a mailing list, and at
    least `min_quote_share` of a quote level matches the original. `sent_at` can be any orderable
    type; nulls sort first, and ties are broken by id.

    The result has those four columns, with quotes and attribution lines removed from `text`, plus:

    - `parent_id`: the message being replied to, or null for a thread's root message;
    - `thread_id`: a hash of the root message;
    - `conversation_id` and the 0-based `turn`. The earliest reply continues its parent's
      conversation and each later reply starts a new one, so every turn replies to the previous one.

    Identical rows are deduplicated. Distinct rows stay separate even if their ids are equal or
    null. Null text is treated as empty. A message with empty text or only unmatched quotes has no
    parent. Texts are never truncated. Empty input gives empty output. Other columns are ignored.
    """
    fields = F.struct(
        "message_id", "sent_at", "author", text_or_empty().alias("text"), *scope
    )
    digest = F.xxhash64(F.to_json(fields), "sent_at").alias("digest")
    keyed_df = messages.select(
        F.struct("sent_at", "message_id", digest).alias("message"),
        F.xxhash64(F.lit(0), *map(F.xxhash64, scope)).alias("scope"),
        "author",
        "text",
    )
    parsed_df = materialize(
        map_texts(keyed_df.dropDuplicates(["message"]), _parse_messages, _PARSED_SCHEMA)
    )
    parents = materialize(_find_parents(parsed_df, min_quote_share))
    first_replies = parents.groupBy("parent").agg(F.min("message").alias("message"))
    roots = _resolve_roots(
        materialize(
            union_with_label({"thread": parents, "conversation": first_replies}, "kind")
        )
    )

    def get_value_for_kind(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    thread_positions = roots.groupBy("message").agg(
        get_value_for_kind("thread", "top.digest").alias("thread_id"),
        get_value_for_kind("conversation", "top.digest").alias("conversation_id"),
        get_value_for_kind("conversation", "distance").alias("turn"),
    )
    threaded_df = parsed_df.join(parents, "message", "left").join(
        thread_positions, "message", "left"
    )
    return threaded_df.select(
        "message.message_id",
        "message.sent_at",
        "author",
        "text",
        F.col("parent.message_id").alias("parent_id"),
        F.coalesce("thread_id", "message.digest").alias("thread_id"),
        F.coalesce("conversation_id", "message.digest").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
    )


def format_chats(turns: DataFrame, max_turns: int = MAX_TURNS_PER_CHAT) -> DataFrame:
    """Render the output of `thread_messages` as ChatML, using authors as roles.

    Conversations are split into parts of at most `max_turns` turns, which bounds the size a task
    must handle without dropping turns. Each row has `thread_id`, `conversation_id`, the 0-based
    `part`, `answers` (the id of the message the part replies to), `message_ids`, `n_turns` and
    `text`. Null authors default to `user`. ChatML special tokens inside a message are sanitised so
    that it cannot inject another turn.
    """

    def sanitise(text: Column) -> Column:
        return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")

    role = F.regexp_replace(
        F.coalesce(F.col("author").cast("string"), F.lit("user")), r"\s+", " "
    )
    rendered = F.format_string(
        "<|im_start|>%s\n%s<|im_end|>\n", sanitise(role), sanitise(text_or_empty())
    )
    turn = F.struct("turn", "message_id", "parent_id", rendered.alias("rendered"))
    part = F.floor(F.col("turn") / max_turns).alias("part")
    by_part = turns.groupBy("thread_id", "conversation_id", part)
    return by_part.agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "thread_id",
        "conversation_id",
        "part",
        F.col("turns")[0]["parent_id"].alias("answers"),
        F.col("turns.message_id").alias("message_ids"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.rendered", "").alias("text"),
    )

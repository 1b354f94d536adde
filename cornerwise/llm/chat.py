"""Render conversations with a chat template, and validate that the output parses back to the same turns.

    conversation := turn*
    turn         := "<|im_start|>" role "\\n" text "<|im_end|>\\n"

The parser is the source of truth for the format. Each turn is first rendered unescaped and parsed
back. If the round trip fails, progressively stronger escaping is applied until it succeeds. Ordinary
text therefore reaches the model unchanged, and no text can inject a turn.

All expressions in this module run in the JVM.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    forall,
    format_string,
    instr,
    length,
    lit,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from cornerwise.llm.corpus import bind_once
from cornerwise.operators.timelines import prior_count, add_prior_aggregates

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MAX_TURNS_PER_PART = 256

# (plain, escaped) pairs. Every control token in the template starts with "<|".
_AMPERSAND, _CONTROL, _LINE_FEED = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")
# Escape levels for text, weakest first. Roles also escape line feeds, since a line feed terminates the role.
_ESCAPE_LEVELS = [[], [_CONTROL], [_AMPERSAND, _CONTROL]]


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def unescape(content: Column) -> Column:
    """Decode the escape sequences in a rendered role or text."""
    return _replace_all(
        content,
        [(escaped, plain) for plain, escaped in (_LINE_FEED, _CONTROL, _AMPERSAND)],
    )


def parse_conversation(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of `role, text` structs, or null if it is malformed."""
    turn_pattern = (
        r"\A(?:[^\n<]++|<(?!\|))*+\n(?:[^<]++|<(?!\|))*+\Q" + TURN_END + r"\E\z"
    )

    def parse_turn(chunk: Column) -> Column:
        body = substring_index(chunk, TURN_END, 1)
        role = substring_index(body, "\n", 1)
        text = substr(body, instr(body, "\n") + 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def parse_turns(segments: Column) -> Column:
        chunks = F.slice(segments, 2, size(segments))
        is_well_formed = (segments[0] == "") & forall(
            chunks, lambda chunk: chunk.rlike(turn_pattern)
        )
        return when(is_well_formed, transform(chunks, parse_turn))

    return bind_once(split(formatted, rf"\Q{TURN_START}\E"), parse_turns)


def _render_turn(turn: Column) -> Column:
    """Render a turn with the weakest escape level that round-trips through the parser."""

    def try_render(escapes: list[tuple[str, str]]) -> Column:
        role = _replace_all(turn["role"], escapes and [*escapes, _LINE_FEED])
        rendered = concat(
            lit(TURN_START),
            role,
            lit("\n"),
            _replace_all(turn["text"], escapes),
            lit(TURN_END),
        )
        return bind_once(
            rendered, lambda text: when(parse_conversation(text) == array(turn), text)
        )

    return coalesce(*map(try_render, _ESCAPE_LEVELS))


def _compute_loss_spans(turns: Column, trained_role: str) -> Column:
    """Return the offsets of the `trained_role` texts within the concatenated rendered turns."""

    def accumulate(acc: Column, entry: Column) -> Column:
        end = acc["end"] + length(entry["rendered"])
        start = acc["end"] + instr(entry["rendered"], "\n")
        span = struct(start.alias("start"), (end - len(TURN_END)).alias("end"))
        spans = when(
            entry["turn"]["role"] == trained_role, array_append(acc["spans"], span)
        )
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate, lambda acc: acc["spans"])


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render `conv_id, turn, role, text` rows as `conv_id, part, formatted, loss_spans`.

    Each conversation becomes one row (part 0) unless it has more than `part_turns` turns. Longer ones are
    split into parts that concatenate to the full text, so no conversation has to fit in a single task. Loss
    spans cover the rendered texts of `trained_role`, as 0-based, end-exclusive code point offsets.

    Every input row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then role and text.
    A null role or text is treated as empty, and all rows with a null `conv_id` form one conversation.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.select("conv_id", "turn", role, text)
    indexed = add_prior_aggregates(
        normalized,
        ["conv_id"],
        [asc_nulls_last("turn"), "role", "text"],
        {"place": prior_count()},
    )
    turn = struct("role", "text")
    entries = sort_array(
        collect_list(
            struct("place", turn.alias("turn"), _render_turn(turn).alias("rendered"))
        )
    )
    parts = indexed.groupBy("conv_id", expr(f"place DIV {part_turns} AS part")).agg(
        entries.alias("entries")
    )

    def validate_round_trip(formatted: Column) -> Column:
        error = raise_error(
            format_string("conversation %s does not parse back to its turns", "conv_id")
        )
        return when(
            parse_conversation(formatted) == col("entries.turn"), formatted
        ).otherwise(error)

    return parts.select(
        "conv_id",
        "part",
        bind_once(array_join("entries.rendered", ""), validate_round_trip).alias(
            "formatted"
        ),
        _compute_loss_spans(col("entries"), trained_role).alias("loss_spans"),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: substr(formatted, span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(transform(span_texts, unescape), "")


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute one audit row per conversation, using only the output of `format_conversations`.

    `turns_sha256` hashes the role and text of each parsed turn, each followed by a line feed. `loss_chars`
    and `loss_sha256` are the length and hash of `extract_loss_text`. SHA-256 cannot be computed per part and
    merged, so unlike formatting, this step collects a conversation's full text into one row.
    """
    parsed = parts.select("*", parse_conversation(col("formatted")).alias("turns"))
    lines = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(
            collect_list(struct("part", lines.alias("lines"), loss_text.alias("loss")))
        ).alias("parts"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )

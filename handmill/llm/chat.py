"""Format conversations of typed content parts as training texts, in built-in expressions only."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from handmill.functions.columns import literal, named_exprs, only_if
from handmill.llm.chat_parts import ExpandedTokens
from handmill.llm.chat_template import ChatTemplate

SEGMENT_TURNS = 256
TRAINED_ROLE = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    expansion: ExpandedTokens = ExpandedTokens(),
    segment_turns: int = SEGMENT_TURNS,
    train_turn_ends: bool = False,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts`; other columns are ignored.

    There is a row per `conv_id` and `segment`, a range of `segment_turns` turn numbers, so that an
    endless conversation is spread over tasks. Its segments, in order, join up to the whole of it.

    formatted: the turns in order. Neighbouring text parts are joined by a line break.
    loss_spans: `start` (in code points from 0) and `length` of each text of the assistant, and with
        `train_turn_ends` of the marker that ends its turn. Placeholders are never under the mask.
    attachments: `start` of the placeholder, `turn`, `type`, `uri` and the `tokens` it expands to.
    n_turns, attachment_tokens: the totals.

    Null roles, parts and texts are empty, null ids form one conversation, and null turn numbers
    come last, in a null segment. Rows with one turn number, repeated ones too, are all kept, in the
    order of their role and parts. An empty frame gives no rows.
    """
    segment = ("conv_id", "segment")
    of_segment = f"PARTITION BY {', '.join(segment)}"
    placed = turns.selectExpr(
        "conv_id", f"floor(turn / {segment_turns}) AS segment", "turn", "role", "parts"
    ).selectExpr(
        "*", f"row_number() OVER ({of_segment} ORDER BY turn, role, parts) AS place"
    )

    in_order = f"OVER ({of_segment} ORDER BY place, pos ROWS UNBOUNDED PRECEDING)"
    fragments = (
        placed.selectExpr(
            "*", f"posexplode({_turn_fragments(template, expansion, train_turn_ends)})"
        )
        .selectExpr(
            *segment, "turn", "place", "pos", "col.*", "length(col.text) AS length"
        )
        .where("length > 0")
        .selectExpr("*", f"sum(length) {in_order} - length AS start")
    )

    def listed(condition: str, fields: str) -> str:
        return f"sort_array(collect_list({only_if(condition, f'struct(start, {fields})')}))"

    return fragments.groupBy(*segment).agg(
        *named_exprs(
            formatted=f"concat_ws('', {listed('true', 'text')}.text)",
            loss_spans=listed("is_trained", "length"),
            attachments=listed("tokens IS NOT NULL", "turn, type, uri, tokens"),
            n_turns="bigint(max(place))",
            attachment_tokens="nvl(sum(tokens), 0)",
        )
    )


def parse_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add what `formatted` and `loss_spans` say, unescaped, to audit the formatting.

    `turns` lists each turn's `role` and `text`, placeholders included; `loss_text` is all the text
    under the loss mask.
    """
    end, content = (
        literal(re.escape(m)) for m in (template.turn_end, template.content_start)
    )
    halves = f"""transform(filter(split(formatted, {end}), turn -> turn <> ''),
        turn -> split(substring(turn, {len(template.turn_start) + 1}), {content}))"""
    turns = f"""transform({halves}, pair -> named_struct(
        'role', {template.unescape("pair[0]")}, 'text', {template.unescape("pair[1]")}))"""
    masked = "transform(loss_spans, span -> substring(formatted, span.start + 1, span.length))"
    loss_text = template.unescape(f"concat_ws('', {masked})")
    return formatted.withColumns({"turns": expr(turns), "loss_text": expr(loss_text)})


def _turn_fragments(
    template: ChatTemplate, expansion: ExpandedTokens, train_turn_ends: bool
) -> str:
    """The list of a turn's header, its parts and its end."""

    def fragment(text: str, is_trained: str, part: str | None = None) -> str:
        details = (
            [expansion.visit(part), f"{part}.type", f"{part}.uri"]
            if part
            else ["NULL"] * 3
        )
        values = zip(
            ("text", "is_trained", "tokens", "type", "uri"),
            (text, is_trained, *details),
        )
        return f"struct({', '.join(f'{value} AS {name}' for name, value in values)})"

    def is_text(part: str) -> str:
        return f"({expansion.visit(part)} IS NULL)"

    is_trained = f"role <=> {literal(TRAINED_ROLE)}"
    start = literal(template.turn_start)
    content = literal(template.content_start)
    header = fragment(f"concat({start}, {template.escape('role')}, {content})", "false")
    line_break = (
        f"if(i > 0 AND {is_text('part')} AND {is_text('get(parts, i - 1)')}, '\\n', '')"
    )
    body = fragment(
        f"concat({line_break}, {template.visit('part')})",
        f"{is_trained} AND {is_text('part')}",
        "part",
    )
    end = fragment(
        literal(template.turn_end), is_trained if train_turn_ends else "false"
    )
    bodies = f"nvl(transform(parts, (part, i) -> {body}), array())"
    return f"concat(array({header}), {bodies}, array({end}))"

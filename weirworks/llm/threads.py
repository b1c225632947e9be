"""Convert email and forum threads to chats: link replies by their quoted text, order them and strip the quotes.

Each message is split into sentences by quote level. Sentences are normalised and hashed so that quotes still match
after trimming and rewrapping. Quoted hashes are joined to the message where they first appeared. Replies form a tree
per conversation, which is numbered depth-first using joins, so no task has to hold a whole conversation.
"""

import re
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from weirworks.llm.columns import materialize_for_join, text_or_empty
from weirworks.operators.drainage import accumulate_upstream, trace_downstream
from weirworks.operators.joins import lookup
from weirworks.operators.ordering import (
    add_row_index,
    number_stored_rows,
    with_window_columns,
)
from weirworks.storage import materialize

QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)*+")
# The attribution line that an email client adds before a quote, in English, German, French and Spanish.
ATTRIBUTION = re.compile(r"(?:\bwrote|\bschrieb\b.{0,80}|\ba écrit|\bescribió) ?:\s*$")
SENTENCE_BREAK = re.compile(r"[.!?]\s|\n[ \t\r]*+\n")

# Standard ChatML turn markers.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return `conv_id`, `position`, `turn`, `role`, `reply_to`, `is_linked` and unquoted `text` per distinct message.

    A message's parent is the earlier message that its outermost matched quote comes from, which sets `is_linked`.
    Otherwise the parent is inferred from nested quotes in later messages, falling back to the previous message.
    `position` is the zero-based preorder index in the reply tree, and `reply_to` is the parent's turn.

    The source with the most quoted text is chosen, with ties going to the later one. Messages are ordered by `turn`
    (nulls first), then role and text digest. Rows are deduplicated, null text is treated as empty, and rows with a null
    `conv_id` form one conversation. Empty input returns no rows, and other columns are not read.
    """
    passages_schema = "array<struct<level: int, passage: bigint, length: int>>"

    @arrow_udf(f"struct<text: string, passages: {passages_schema}>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        passage_type = pa.struct(
            {"level": pa.int32(), "passage": pa.int64(), "length": pa.int32()}
        )
        message_type = pa.struct(
            {"text": pa.string(), "passages": pa.list_(passage_type)}
        )
        return pa.array([parse_message(text.as_py()) for text in texts], message_type)

    key_columns = ["conv_id", "turn", "role"]
    digest = unhex(
        sha2(to_json(struct(*key_columns, text_or_empty().alias("text"))), 256)
    ).alias("digest")
    parsed_messages = materialize(
        messages.select(
            *key_columns, digest, parse_batch(text_or_empty()).alias("parsed")
        )
    )
    parsed_messages = number_stored_rows(parsed_messages, "row")
    # Only the first of each set of duplicates becomes a node, which deduplicates without shuffling texts and passages.
    first_rows = parsed_messages.groupBy(*key_columns, "digest").agg(
        F.min("row").alias("row")
    )
    nodes = materialize(
        add_row_index(first_rows, "node", [*key_columns, "digest"]).drop("digest")
    )

    row_to_node = materialize_for_join(nodes.select("row", "node"))
    node_passages = parsed_messages.select("row", "conv_id", "parsed.passages").join(
        row_to_node, "row"
    )
    quoted_parents = _find_quoted_parents(
        node_passages.select("conv_id", "node", inline("passages"))
    )
    roots = nodes.groupBy("conv_id").agg(F.min("node").alias("opening"))
    links = lookup(nodes, roots, "conv_id", nulls_match=True).join(
        quoted_parents, "node", "left"
    )
    parent = "coalesce(quoted, if(node > opening, node - 1, NULL))"
    links = materialize(
        links.selectExpr(
            "node", f"{parent} AS target", "quoted IS NOT NULL AS is_linked"
        )
    )

    positions = _add_preorder_position(links.withColumn("parent", col("target")))
    positions = lookup(
        positions, nodes.selectExpr("node AS parent", "turn AS reply_to"), "parent"
    )
    positions = materialize_for_join(
        positions.join(row_to_node, "node").select(
            "row", "position", "reply_to", "is_linked"
        )
    )
    threaded = parsed_messages.join(positions, "row")
    return threaded.select(
        "conv_id", "position", "turn", "role", "reply_to", "is_linked", "parsed.text"
    )


def format_chats(threaded: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Group threaded messages into `conv_id`, `part`, `n_messages`, `n_linked`, `turns`, `reply_to` and ChatML `chat`.

    Conversations are split into parts of at most `messages_per_part` messages to limit row size. A null role is
    written as "unknown", and ChatML markers inside a message are escaped with spaces so that they cannot end a turn.
    """

    def escape_markers(value: Column) -> Column:
        return regexp_replace(value, r"<\|(im_(?:start|end))\|>", "<| $1 |>")

    role = escape_markers(coalesce("role", lit("unknown")))
    chatml_turn = concat(
        lit(TURN_START), role, lit("\n"), escape_markers(col("text")), lit(TURN_END)
    ).alias("written")
    parts = threaded.groupBy(
        "conv_id", expr(f"position DIV {messages_per_part} AS part")
    ).agg(
        count("*").alias("n_messages"),
        count_if("is_linked").alias("n_linked"),
        sort_array(
            collect_list(struct("position", "turn", "reply_to", chatml_turn))
        ).alias("messages"),
    )
    chat = array_join("messages.written", "\n").alias("chat")
    return parts.select(
        "*", col("messages.turn").alias("turns"), "messages.reply_to", chat
    ).drop("messages")


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the text without quotes or attribution lines, plus the quote level, hash and length of each sentence."""
    lines = []
    for line in text.split("\n"):
        quote_prefix = QUOTE_MARKS.match(line).group()
        lines.append((quote_prefix.count(">"), line[len(quote_prefix) :]))
    blocks = [
        (level, "\n".join(line for _, line in group))
        for level, group in groupby(lines, lambda line: line[0])
    ]

    unquoted_blocks, passages = [], set()
    for (level, block), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        body, _, last_line = block.rstrip().rpartition("\n")
        if next_level > level and ATTRIBUTION.search(last_line):
            block = body
        if level == 0 and block.strip():
            unquoted_blocks.append(block.strip("\r\n"))
        sentences = (
            " ".join(sentence.split()).rstrip(".!?")
            for sentence in SENTENCE_BREAK.split(block.casefold())
        )
        passages |= {
            (level, xxhash.xxh3_64_intdigest(sentence.encode()) >> 1, len(sentence))
            for sentence in sentences
            if sentence
        }
    return (
        "\n".join(unquoted_blocks) if any(level for level, _ in blocks) else text
    ), sorted(passages)


def _find_quoted_parents(passages: DataFrame) -> DataFrame:
    """Return each `node` whose parent can be inferred from quotes, with that earlier node as `quoted`."""
    originals = (
        passages.filter("level = 0")
        .groupBy("conv_id", "passage")
        .agg(F.min("node").alias("source"))
    )
    quotes = lookup(
        passages.filter("level > 0"),
        originals,
        ["conv_id", "passage"],
        "inner",
        nulls_match=True,
    )
    quote_lengths = (
        quotes.filter("source < node")
        .repartition("node")
        .groupBy("node", "level", "source")
        .sum("length")
    )
    sources = quote_lengths.groupBy("node", "level").agg(
        expr("max_by(source, (`sum(length)`, source)) AS source")
    )

    # The source at each quote level replies to the source at the next deeper one. A message's own quotes take priority.
    outer_source = lag("source").over(Window.partitionBy("node").orderBy("level"))
    candidates = sources.select(
        coalesce(outer_source, "node").alias("node"),
        "source",
        outer_source.isNull().alias("is_own"),
    )
    return (
        candidates.filter("source < node")
        .groupBy("node")
        .agg(expr("max_by(source, (is_own, source)) AS quoted"))
    )


def _add_preorder_position(links: DataFrame) -> DataFrame:
    """Add each node's preorder `position`: its parent's position + 1 + the subtree sizes of its earlier siblings."""
    subtrees = accumulate_upstream(
        links.withColumn("size", lit(1).cast("long")), ["size"]
    ).select("node", "size")
    siblings = with_window_columns(
        links.join(subtrees, "node"), ["target"], ["node"], sums=["size"]
    )
    offsets = siblings.selectExpr(
        *links.columns, "if(target IS NULL, 0, size_so_far - size + 1) AS position"
    )
    return trace_downstream(offsets, ["position"])

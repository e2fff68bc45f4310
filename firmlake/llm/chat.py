"""Convert reply trees into formatted conversations with loss masks. No Python runs on the executors.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Anything in a role or text that resembles
one of these delimiters is backslash-escaped, so messages cannot inject turns and the format round-trips losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import let, run_with_scratch_cleanup, store, store_with_metrics
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import skew_join

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

# Characters to escape: a backslash, a # after another #, the slash in </turn>, and (roles only) a space after a colon.
_UNSAFE_IN_TEXT = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_UNSAFE_IN_ROLE = rf"{_UNSAFE_IN_TEXT}|(?<=:) "


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A path's score is the
    mean of its messages' scores. The result has ``conv_id``, ``rank`` (1-based), ``leaf_id``, ``score``, ``text``, and
    ``loss_spans``: the ``start`` (0-based) and ``length``, in code points, of each ``trained_role`` message's text.

    Null scores are ignored, and unscored paths rank last. Ties are broken by longest path, then lowest leaf ID.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. A message whose
    parent is null or missing is a root. Messages with a null ID, and those in or descending from a cycle, are dropped.
    Rows sharing a ``message_id`` are deduplicated, keeping the maximum by parent, score, role and text. Other columns
    are ignored.
    """
    grouped = messages.where("message_id IS NOT NULL").groupBy("conv_id", "message_id")
    parent = (
        F.col("parent_id").cast(messages.schema["message_id"].dataType).alias("parent")
    )
    deduped_df = grouped.agg(
        F.max(F.struct(parent, "score", "role", "text")).alias("message")
    )
    # Wrap conv_id in a struct to make the join key null-safe.
    nodes = store(
        deduped_df.selectExpr(
            "struct(conv_id) AS tree", "message_id AS node", "message.*"
        )
    )
    top_paths = run_with_scratch_cleanup(
        messages.sparkSession, lambda: _select_top_paths(nodes, branches)
    )

    turns = skew_join(
        top_paths, nodes.select("tree", "node", "role", "text"), ["tree", "node"]
    ).select(
        *top_paths.columns,
        F.concat(
            F.lit(TURN_START), _escape("role", _UNSAFE_IN_ROLE), F.lit(ROLE_END)
        ).alias("head"),
        _escape("text", _UNSAFE_IN_TEXT).alias("body"),
        (F.col("role") == trained_role).alias("trained"),
    )
    path_window = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    end_offset = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(
        path_window
    )
    turns_with_offsets = turns.withColumn(
        "start", end_offset - F.length("body") - len(TURN_END)
    )
    turn = F.struct("start", F.concat("head", "body", F.lit(TURN_END)).alias("turn"))
    span = F.when(
        F.col("trained"),
        F.struct("start", F.length("body").cast("long").alias("length")),
    )
    paths = turns_with_offsets.groupBy("tree", "leaf", "rank", "score").agg(
        F.array_join(F.sort_array(F.collect_list(turn))["turn"], "").alias("text"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
    return paths.selectExpr(
        "tree.conv_id", "rank", "leaf AS leaf_id", "score", "text", "loss_spans"
    )


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) into reply chains.

    Every row, including duplicates, becomes a message whose parent is the previous one. Null turns sort last, and ties
    are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = turns.select(
        "conv_id", F.row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
    )


def enumerate_paths(nodes: DataFrame) -> DataFrame:
    """For each ``leaf`` of each ``tree``, return every ``node`` up to the root, with its ``height`` above the leaf.

    Uses pointer jumping: each iteration joins both the paths and the ancestor table to the ancestor table, doubling the
    distance they cover, so a thread of 1,000 replies takes ten iterations. A missing parent is included as the last
    node of its path. Leaves descending from a cycle are excluded.
    """
    edges = nodes.where("parent IS NOT NULL")
    node_refs = nodes.selectExpr(
        "tree", "stack(2, node, 0, parent, 1) AS (node, replies)"
    )
    leaves = (
        node_refs.groupBy("tree", "node")
        .agg(F.sum("replies").alias("replies"))
        .where("replies = 0")
    )
    # Each row links ``origin`` up to ``node``. Rows with a height are path entries; the rest are ancestor pointers.
    links = union_by_name(
        leaves.selectExpr("tree", "node AS origin", "node", "0L AS height"),
        edges.selectExpr("tree", "node AS origin", "parent AS node"),
    )
    paths, stride, ancestor_count = [], 1, None
    while True:
        previous_count, (links, ancestor_count) = ancestor_count, store_with_metrics(
            links, "count_if(height IS NULL)"
        )
        paths.append(links.where("height IS NOT NULL"))
        ancestors = links.where("height IS NULL")
        # The count drops on every iteration unless all remaining ancestor pointers lead into a cycle.
        if ancestor_count in (0, previous_count):
            break
        jumps = ancestors.selectExpr("tree", "origin AS node", "node AS above")
        joined_df = skew_join(union_by_name(*paths, ancestors), jumps, ["tree", "node"])
        links = joined_df.selectExpr(
            "tree", "origin", "above AS node", f"height + {stride} AS height"
        )
        stride = 2 * stride
    result = union_by_name(*paths)
    if ancestor_count:
        result = skew_join(result, ancestors, ["tree", "origin"], "left_anti")
    return result.withColumnRenamed("origin", "leaf")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_masked_texts(text: Column, spans: Column) -> Column:
    """Return an array of the unescaped texts covered by a formatted conversation's loss mask."""

    # UTF-32 is fixed-width, so a span can be located without scanning from the start. Spark encodes it big-endian.
    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            with_bom = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                F.substring(utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]),
            )
            return _unescape(F.decode(with_bom, "UTF-32"))

        return F.transform(spans, extract_span)

    return let(F.encode(text, "UTF-32"), extract_spans)


def _select_top_paths(nodes: DataFrame, branches: int) -> DataFrame:
    paths = enumerate_paths(nodes)
    scored_df = skew_join(
        paths, nodes.select("tree", "node", "score"), ["tree", "node"]
    )
    leaves = scored_df.groupBy("tree", "leaf").agg(
        F.round(F.avg("score"), 9).alias("score"), F.count("*").alias("turns")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc_nulls_last("score"), F.desc("turns"), "leaf"
    )
    # Spark also applies this limit before the shuffle, so even a tree with many leaves shuffles only a few rows.
    top_leaves = leaves.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= branches
    )
    return skew_join(paths, top_leaves.drop("turns"), ["tree", "leaf"])


def _escape(column: str, unsafe_pattern: str) -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), unsafe_pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")

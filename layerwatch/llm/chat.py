"""Convert conversations into training examples: one per reply, with all preceding turns as context.

A turn is formatted as ``<|im_start|>``, its role, a newline, its text, ``<|im_end|>`` and a newline. To prevent
control token injection, every ``<|`` in a role or text is escaped by inserting a backslash between the two characters.
Sequences that already have backslashes there get one more, so escaping is reversible. All other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.llm.columns import null_to_empty
from layerwatch.operators.partitioning import broadcast_if_small
from layerwatch.operators.sequences import with_global_row_number
from layerwatch.sources.storage import materialise

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TURNS_PER_PART = 512

_MAX_TURN = 2**63 - 1


def build_prefix_examples(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example for each turn of ``reply_role``.

    Returns ``conv_id``, the zero-based ``example`` index, ``n_examples``, the formatted ``text``, and the reply's code
    point range from ``loss_start`` to ``loss_end`` (exclusive). Only that range should contribute to the training loss.

    No task holds more than ``part_turns`` turns of a conversation, even if they all have the same turn number. Longer
    conversations have ``n_parts`` above 1, and their examples span several rows, to be concatenated in ``part`` order.
    The loss columns are null in all but the last of these rows.

    A null role or text is treated as empty, and a null turn sorts last. Rows with the same turn number, including exact
    duplicates, are kept as separate turns ordered by role and text. Rows with a null ``conv_id`` are dropped.

    Args:
        keep_unanswered: If a conversation does not end with a reply, emit one extra example with the full conversation
            and no loss mask.
        train_turn_end: Include the end marker in the loss mask, so the model learns when to stop.
    """
    part_key = ["conv_id", "part"]
    is_reply = F.col("role") == reply_role
    df = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    df = _renumber_skewed_conversations(df, part_turns).withColumn(
        "part", floor_div(F.col("turn"), part_turns)
    )

    # Count examples from the roles alone, so the text column is read and shuffled only once.
    running_window = Window.partitionBy("conv_id").orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unanswered = (F.last("last_turn.role").over(full_window) != reply_role) & F.lit(
        keep_unanswered
    )
    counts = (
        df.groupBy(*part_key)
        .agg(
            F.count_if(is_reply).alias("replies"),
            F.max(F.struct("turn", "role")).alias("last_turn"),
        )
        .select(
            *part_key,
            (F.sum("replies").over(running_window) - F.col("replies")).alias(
                "first_example"
            ),
            (F.sum("replies").over(full_window) + is_unanswered.cast("long")).alias(
                "n_examples"
            ),
            F.count("*").over(full_window).alias("n_parts"),
        )
    )

    def build_reply_info(turn: Column, index: Column) -> Column:
        reply_info = F.struct(
            (index + 1).alias("turns"), F.length(escape(turn["text"])).alias("chars")
        )
        return F.when(turn["role"] == reply_role, reply_info)

    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    parts = (
        df.repartition(*part_key)
        .groupBy(*part_key)
        .agg(sorted_turns)
        .select(
            *part_key,
            F.transform(
                "turns", lambda turn: format_turn(turn["role"], turn["text"])
            ).alias("written"),
            F.array_compact(F.transform("turns", build_reply_info)).alias("replies"),
        )
    )

    # Each part yields a prefix for each of its own replies, and is included in full as context for all later examples.
    used_part_counts = counts.filter(F.col("first_example") < F.col("n_examples")).hint(
        "merge"
    )
    examples = parts.join(used_part_counts, part_key).withColumn(
        "example", F.explode(F.sequence("first_example", F.col("n_examples") - 1))
    )
    reply = F.get("replies", (F.col("example") - F.col("first_example")).cast("int"))
    text = F.array_join(
        F.slice("written", 1, F.coalesce(reply["turns"], F.size("written"))), ""
    )
    reply_end = F.when(reply.isNotNull(), F.length("text") - len(f"{TURN_END}\n"))
    return examples.withColumn("text", text).select(
        "conv_id",
        "example",
        "n_examples",
        "part",
        "n_parts",
        "text",
        (reply_end - reply["chars"]).alias("loss_start"),
        (reply_end + len(TURN_END) * train_turn_end).alias("loss_end"),
    )


def format_turn(role: Column, text: Column) -> Column:
    """Apply the chat template to a turn. A newline ends the role, so newlines and ``%`` in it are percent-encoded."""
    encoded_role = F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    return F.concat(
        F.lit(TURN_START),
        escape(encoded_role),
        F.lit("\n"),
        escape(text),
        F.lit(f"{TURN_END}\n"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array with the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = F.replace(
            F.replace(unescape(fields[0]), F.lit("%0A"), F.lit("\n")),
            F.lit("%25"),
            F.lit("%"),
        )
        return F.struct(role.alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by a :func:`build_prefix_examples` row's loss mask, or null if it has none."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def escape(text: Column) -> Column:
    """Escape ``<|`` sequences so that the text contains no control tokens."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _renumber_skewed_conversations(df: DataFrame, part_turns: int) -> DataFrame:
    """Use a distributed sort to renumber conversations whose duplicate turn numbers would overflow a part."""
    part_sizes = df.groupBy("conv_id", floor_div(F.col("turn"), part_turns)).count()
    skewed_ids = materialise(
        part_sizes.filter(F.col("count") > part_turns).select("conv_id").distinct()
    )
    if skewed_ids.isEmpty():
        return df
    skewed_ids = broadcast_if_small(skewed_ids)
    # Duplicate rows are interchangeable, so any stable tiebreaker lets the sort spread them across tasks.
    skewed = materialise(
        df.join(skewed_ids, "conv_id", "semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    ranked = with_global_row_number(
        skewed, ["conv_id", "turn", "role", "text", "copy"], "position"
    )
    renumbered = ranked.withColumn("turn", F.col("position")).select(*df.columns)
    return df.join(skewed_ids, "conv_id", "anti").unionByName(renumbered)

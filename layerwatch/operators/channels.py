"""Classify, validate and parse the messages received by the result collectors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.functions.lines import CHANNELS, Channel

RESULT_KEY = ("bench_id", "channel", "seq_id")


def is_data_message() -> Column:
    """Check whether a row is a data message rather than a control message, such as a subscription confirmation."""
    return F.col("msg_type") == "message"


def filter_channel_messages(messages: DataFrame, channel: Channel) -> DataFrame:
    """Return the data messages of one channel, including invalid ones."""
    return messages.filter(is_data_message() & (F.col("channel") == channel.name))


def line_verdict(channel: Channel) -> Column:
    """Classify a line of the given channel as ``ok``, ``bad_number`` or ``field_count``."""
    line = F.col("line")
    error_type = F.when(channel.has_field_count(line), "bad_number").otherwise(
        "field_count"
    )
    return F.when(channel.is_valid(line), "ok").otherwise(error_type)


def value_by_channel(
    channels: Sequence[Channel], value_fn: Callable[[Channel], Column]
) -> Column:
    """Return the result of ``value_fn`` for the row's channel, or null if that channel is not in ``channels``."""
    return F.coalesce(
        *(
            F.when(F.col("channel") == channel.name, value_fn(channel))
            for channel in channels
        )
    )


def verdict() -> Column:
    """Classify a row as ``control``, ``other_channel``, or the :func:`line_verdict` for its channel."""
    cases = F.when(~is_data_message(), "control")
    for channel in CHANNELS:
        cases = cases.when(F.col("channel") == channel.name, line_verdict(channel))
    return cases.otherwise("other_channel")


def seq_id() -> Column:
    """Extract the batch number, which is the first field of a valid line on any channel."""
    return F.substring_index("line", ",", 1).try_cast("long")


def filter_valid_results(messages: DataFrame) -> DataFrame:
    """Return the valid lines of all three channels, with their ``seq_id``."""
    return messages.filter(is_data_message() & (verdict() == "ok")).withColumn(
        "seq_id", seq_id()
    )


def parse_channel_results(messages: DataFrame, channel: Channel) -> DataFrame:
    """Parse one channel's valid lines into typed fields, keeping ``line_id`` and ``bench_id``."""
    line = F.col("line")
    return (
        filter_channel_messages(messages, channel)
        .filter(channel.is_valid(line))
        .select("line_id", "bench_id", *channel.parse(line))
    )

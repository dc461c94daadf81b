"""Encode and parse end records, which a producer sends on the tile feed to mark a print as finished.

An end record's payload is a MessagePack map with the single entry ``end_of_print``, whose value is the print's id. It
may share its ``message_id`` with the preceding message. On a topic it must be sent to every partition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the MessagePack specification: a one-entry map with a 12-byte key; the fixstr marker, which stores the length
# in its low five bits; and the str 8/16/32 markers, which are followed by a length of 1, 2 or 4 bytes.
_END_RECORD_PREFIX = b"\x81\xacend_of_print"
_FIXSTR_MARKER = 0xA0
_LENGTH_BYTES = {0xD9: 1, 0xDA: 2, 0xDB: 4}


def encode_end_record(print_id: Column) -> Column:
    """Encode the end record payload for a print."""
    length = F.unhex(F.format_string("%08x", F.octet_length(print_id)))
    return F.concat(
        F.lit(_END_RECORD_PREFIX + b"\xdb"), length, print_id.cast("binary")
    )


def parse_end_record(payload: Column) -> Column:
    """Extract the print id from a payload; null unless the payload is a complete end record."""

    def read_uint(offset: int, size: int) -> Column:
        return F.conv(
            F.hex(F.substring(payload, len(_END_RECORD_PREFIX) + 1 + offset, size)),
            16,
            10,
        ).try_cast("long")

    def read_string(offset: int, length: Column) -> Column:
        tail = F.substr(payload, F.lit(len(_END_RECORD_PREFIX) + 1 + offset))
        return F.when(
            F.length(payload) == len(_END_RECORD_PREFIX) + offset + length,
            F.try_validate_utf8(tail.cast("string")),
        )

    marker = read_uint(0, 1)
    print_id = F.when(
        marker.between(_FIXSTR_MARKER, _FIXSTR_MARKER + 31),
        read_string(1, marker - _FIXSTR_MARKER),
    )
    for str_marker, size in _LENGTH_BYTES.items():
        print_id = print_id.when(
            marker == str_marker, read_string(1 + size, read_uint(1, size))
        )
    return F.when(
        F.substring(payload, 1, len(_END_RECORD_PREFIX)) == F.lit(_END_RECORD_PREFIX),
        print_id,
    )

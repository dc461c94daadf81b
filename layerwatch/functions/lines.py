"""Format and parse the text lines published on the three result channels.

Fields are comma-separated and never quoted. The formatters take their fields from the columns ``seq_id``,
``print_id``, ``tile_id`` and ``saturated``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerwatch.functions.numbers import is_finite
from layerwatch.functions.strict_json import parse_json
from layerwatch.settings import RANKED_POINTS, TILES_PER_LAYER, WINDOW_LAYERS
from layerwatch.sources.tables import CENTROIDS_TYPE

WARM_UP_BATCHES = (WINDOW_LAYERS - 1) * TILES_PER_LAYER
"""Number of batches at the start of a print that precede the first full window and so have no ranking or centroids."""

_FIELD_PATTERNS = {
    "bigint": r" *+[+-]?[0-9]{1,18} *+",
    "double": r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+",
    "string": r"[^,]*+",
}


@dataclass(frozen=True)
class Channel:
    """A result channel and the schema of its lines.

    Attributes:
        name: Channel name used by subscribers.
        fields: Name and type of each field.
        first_seq_id: Sequence id of the first result in a run.
        open_ended: Whether the last field takes the rest of the line, commas included.
        revisable: Whether a duplicate result replaces an earlier one that is still buffered for in-order output.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    first_seq_id: int
    open_ended: bool = False
    revisable: bool = True

    def has_field_count(self, line: Column) -> Column:
        """Check that a line has as many fields as the schema; never null."""
        return F.array_size(self._split(line)).eqNullSafe(len(self.fields))

    def is_valid(self, line: Column) -> Column:
        """Check that a line has the expected fields and that its numeric fields are well formed; never null."""
        pattern = ",".join(_FIELD_PATTERNS[dtype] for _, dtype in self.fields)
        return F.coalesce(
            line.rlike(rf"\A{pattern}" if self.open_ended else rf"\A{pattern}\z"),
            F.lit(False),
        )

    def parse(self, line: Column) -> list[Column]:
        """Parse a valid line into typed columns; strings are kept verbatim."""
        parts = self._split(line)
        return [
            F.get(parts, index).try_cast(dtype).alias(name)
            for index, (name, dtype) in enumerate(self.fields)
        ]

    @property
    def csv_header(self) -> str:
        """The CSV header line for this channel's results."""
        return ",".join(name for name, _ in self.fields) + "\n"

    def csv_records(self, lines: Column) -> Column:
        """Format an array of valid lines as CSV text, with numbers normalised and strings quoted per RFC 4180."""

        def format_field(text: Column, dtype: str) -> Column:
            if dtype != "string":
                return text.try_cast(dtype).cast("string")
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            return F.when(text.rlike(r'\A[^",\r\n]++\z'), text).otherwise(quoted)

        def format_record(parts: Column) -> Column:
            fields = (
                format_field(parts[index], dtype)
                for index, (_, dtype) in enumerate(self.fields)
            )
            return F.concat(F.concat_ws(",", *fields), F.lit("\n"))

        return F.array_join(
            F.transform(F.transform(lines, self._split), format_record), ""
        )

    def _split(self, line: Column) -> Column:
        return F.split(line, ",", len(self.fields) if self.open_ended else -1)


_ID_FIELDS = (("seq_id", "bigint"), ("print_id", "string"), ("tile_id", "bigint"))
_RANK_FIELDS = tuple(
    field
    for rank in range(1, RANKED_POINTS + 1)
    for field in ((f"p_{rank}", "string"), (f"dp_{rank}", "double"))
)

# Channel names and line schemas, as subscribers expect them.
SATURATION = Channel(
    "saturated-pixels", (*_ID_FIELDS, ("saturated", "bigint")), 0, revisable=False
)
RANK = Channel("saturated-rank", (*_ID_FIELDS, *_RANK_FIELDS), WARM_UP_BATCHES)
CENTROID = Channel(
    "centroids",
    (*_ID_FIELDS, ("saturated", "bigint"), ("centroids", "string")),
    WARM_UP_BATCHES,
    open_ended=True,
)
CHANNELS = (SATURATION, RANK, CENTROID)


def saturation_line() -> Column:
    """Format ``seq_id,print_id,tile_id,saturated``."""
    return _format_line(F.col("saturated"))


def rank_line(ranked: Column) -> Column:
    """Format ``seq_id,print_id,tile_id`` and five ``(x;y),deviation`` pairs, with deviations in full precision."""
    return _format_line(_format_points(ranked, "(%d;%d),%s"))


def display_line(ranked: Column) -> Column:
    """Format ``seq_id,print_id,tile_id`` and five ``(x,y),deviation`` pairs, with deviations to two decimals."""
    return _format_line(_format_points(ranked, "(%d,%d),%.2f"))


def format_centroid_line(centroids: Column) -> Column:
    """Format ``seq_id,print_id,tile_id,saturated`` and the centroids as a JSON array."""
    return _format_line(F.col("saturated"), F.to_json(centroids))


def parse_centroids(text: Column) -> Column:
    """Parse the centroids in a line's JSON field; null if it is not a JSON array. Missing fields become null."""
    return parse_json(text, CENTROIDS_TYPE)


def is_valid_centroid_list(centroids: Column) -> Column:
    """Check that a centroid list is non-null and every entry has finite coordinates and a count; never null."""
    all_valid = F.forall(
        centroids,
        lambda c: is_finite(c["x"]) & is_finite(c["y"]) & c["count"].isNotNull(),
    )
    return F.coalesce(all_valid, F.lit(False))


def _format_points(ranked: Column, template: str) -> Column:
    return F.array_join(
        F.transform(
            ranked, lambda p: F.format_string(template, p["x"], p["y"], p["deviation"])
        ),
        ",",
    )


def _format_line(*values: Column) -> Column:
    fields = [*(F.col(name) for name, _ in _ID_FIELDS), *values]
    return F.array_join(
        F.array(*(field.cast("string") for field in fields)), ",", null_replacement=""
    )

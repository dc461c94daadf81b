"""Settings shared by the batch and streaming jobs."""

from dataclasses import dataclass

WINDOW_LAYERS = 3
"""Number of layers in the comparison window."""

RANKED_POINTS = 5
"""Number of points in the top-N ranking by deviation."""

TILE_SIDE = 500
"""Side length of a tile's area on the build plate, in pixels."""

TILE_BYTES = 2 * TILE_SIDE**2
"""Size of a full-size tile image, in bytes."""

TILES_PER_LAYER = 16
"""Number of tiles in a complete layer."""

LOW_SATURATION_LIMIT = 60000
"""Stricter saturation limit used by some installations."""

DEFECT_QUERY = 0
"""Query ID used when posting defect centroids to the evaluation server."""


@dataclass(frozen=True)
class Detection:
    """Thresholds for detecting powder, saturation, outliers and defects.

    Attributes:
        empty_limit: Temperatures below this value are treated as loose powder.
        saturation_limit: Temperatures above this value saturate the camera.
        threshold: A pixel is an outlier if its near and outer means differ by more than this.
        radius: Maximum distance between neighbouring outliers, in pixels.
        min_points: Minimum number of neighbours, including itself, for an outlier to be a core point of a defect.
    """

    empty_limit: int = 5000
    saturation_limit: int = 65000
    threshold: float = 6000.0
    radius: float = 20.0
    min_points: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.empty_limit <= self.saturation_limit:
            raise ValueError("limits must satisfy 0 < empty_limit <= saturation_limit")
        if self.radius < 1 or self.min_points < 1:
            raise ValueError("radius and min_points must be at least 1")


@dataclass(frozen=True)
class Pacing:
    """Rate settings for replaying a print.

    Attributes:
        burst_size: Number of tiles sent per burst.
        interval_s: Seconds between bursts.
        limit: Maximum number of tiles to replay per print, or None for no limit.
    """

    burst_size: int = 1
    interval_s: float = 2
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.burst_size < 1 or self.interval_s < 0 or (self.limit or 0) < 0:
            raise ValueError(
                "burst_size must be positive; interval_s and limit must not be negative"
            )


@dataclass(frozen=True)
class RollingPolicy:
    """Conditions for rolling over to a new output file.

    Attributes:
        max_age_s: Roll over when a line arrives at least this many seconds after the current file's first line.
        max_idle_s: Roll over when a line arrives at least this many seconds after the previous line.
        max_file_bytes: Roll over when a line would make the current file exceed this size.
    """

    max_age_s: float = 15 * 60
    max_idle_s: float = 5 * 60
    max_file_bytes: int = 512 * 2**20

    def __post_init__(self) -> None:
        if min(self.max_age_s, self.max_idle_s, self.max_file_bytes) <= 0:
            raise ValueError("the limits of a file must be positive")

"""Where the tables live and the settings one refresh runs with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The instant the shipped datasets are scored at.
DEFAULT_AS_OF = "2026-12-01 00:00:00"

# Dedup watermark: column and delay.  None turns the watermark off.
DEFAULT_WATERMARK = ("published_at", "1 hour")


@dataclass(frozen=True)
class Layout:
    """Table and checkpoint locations under one root folder.

    ``database`` names the catalog database the tables are registered in;
    ``fmt`` is the table format (``parquet`` here, ``delta`` where installed).
    """

    root: str
    database: str | None = "video_analytics"
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{table}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{stream}"

    def name(self, table: str) -> str | None:
        return f"`{self.database}`.`{table}`" if self.database else None

    @property
    def database_location(self) -> str:
        return f"{self.root.rstrip('/')}/database"


@dataclass(frozen=True)
class RefreshConfig:
    """One scheduled refresh: layout, scoring instant and stream settings."""

    layout: Layout
    # The instant that videos are scored at; None is the time of the refresh.
    as_of: str | dt.datetime | None = None
    watermark: tuple[str, str] | None = DEFAULT_WATERMARK
    # Two-stage silver dedup: a popular video's rows spread over this many
    # tasks before the per-video dedup.  None takes the shuffle partitions, 1
    # runs a single stage.
    dedup_salt_buckets: int | None = None
    top_n_keywords: int = 3
    # Parts that the trend table is kept in by video, so that joins with it by
    # video read it in place.  Worth it for large tables: each refresh writes
    # this many files.  None keeps it as it comes.
    trend_buckets: int | None = None

"""Metadata describing one version of a warehouse."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain
from typing import Any

from loomhouse.schemas import Table


@dataclass(frozen=True)
class Segment:
    """One Parquet folder of a table. If `partition` is None, it may contain rows from any partition.

    `rows` is its net contribution to the table's row count. A nonzero `amendments` marks a delta segment,
    which holds that many change records to merge into earlier segments.
    """

    path: str
    rows: int
    partition: str | None = None
    amendments: int = 0


@dataclass
class Manifest:
    """The warehouse state published by one atomic commit.

    `last_ids` holds the highest id allocated per sequence. `progress` holds the last committed batch of each
    named run or stream, so a restart can skip batches that are already in the tables.
    """

    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    segments: dict[str, list[Segment]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def to_json(self, root: str) -> str:
        """Serialize to JSON. Paths under `root` are made relative so the warehouse can be moved or remounted."""
        fields = asdict(self)
        for segment in chain.from_iterable(fields["segments"].values()):
            segment["path"] = segment["path"].removeprefix(f"{root}/")
        return json.dumps(fields)

    @classmethod
    def from_json(cls, text: str, root: str) -> Manifest:
        def parse_table(key: Sequence[str] = (), **kwargs: Any) -> Table:
            return Table(key=tuple(key), **kwargs)

        def parse_segment(path: str, **kwargs: Any) -> Segment:
            return Segment(path if ":/" in path else f"{root}/{path}", **kwargs)

        fields = json.loads(text)
        fields["tables"] = {
            name: parse_table(**spec) for name, spec in fields["tables"].items()
        }
        fields["segments"] = {
            name: [parse_segment(**spec) for spec in specs]
            for name, specs in fields["segments"].items()
        }
        return cls(**fields)

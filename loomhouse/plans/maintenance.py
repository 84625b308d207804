"""Periodic warehouse maintenance: compacting tables and finding unreferenced data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from loomhouse.storage.warehouse import MAX_SEGMENTS, Warehouse


def compact_tables(warehouse: Warehouse, max_segments: int = MAX_SEGMENTS) -> None:
    """Compact amendments and the small segments appended by streams and logs. Table contents are unchanged."""
    with warehouse.transaction() as transaction:
        for table in transaction.tables:
            transaction.compact(table, max_segments)


def find_unreferenced_folders(
    warehouse: Warehouse, keep_versions: int, tables: Sequence[str] = ()
) -> Iterator[str]:
    """Yield data folders of older versions and failed runs that the last `keep_versions` versions do not reference.

    Nothing is deleted. Folders of runs that may still be in progress are excluded. Pass `tables` to restrict
    the search to those tables.
    """
    if keep_versions < 1:
        raise ValueError("at least the last version must be kept")
    latest = warehouse.snapshot().manifest
    retained = (
        warehouse.snapshot(version).manifest
        for version in range(latest.version + 1)[-keep_versions:]
    )
    referenced = {
        _name(segment.path)
        for manifest in retained
        for segments in manifest.segments.values()
        for segment in segments
    }
    for table in tables or latest.tables:
        for folder in warehouse.written_folders(table, up_to_version=latest.version):
            partitions = warehouse.files.folders_in(folder)
            if referenced.isdisjoint(map(_name, [folder, *partitions])):
                yield folder
            else:
                yield from (
                    partition
                    for partition in partitions
                    if _name(partition) not in referenced
                )


def _name(path: str) -> tuple[str, ...]:
    """Return the last two path components, which contain the write's unique name regardless of the path prefix."""
    return tuple(path.split("/")[-2:])

"""Stored table maintenance: small-file compaction and cleanup of expired data.

Only data written by the running application is ever deleted. Superseded folders from earlier runs are reported
instead, so that an operator can remove them.
"""

import logging
from datetime import timedelta
from typing import NamedTuple

from ledgerfold.folders import DiskUsage
from ledgerfold.sources.stored import StoredTable

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 << 20


class MaintenanceReport(NamedTuple):
    """A table's disk usage before and after maintenance, and the expired folders left by earlier runs."""

    before: DiskUsage
    after: DiskUsage
    left_to_remove: list[str]


def maintain_table(
    table: StoredTable, retain: timedelta, small_file_bytes: int = SMALL_FILE_BYTES
) -> MaintenanceReport:
    """Compact small files and delete data that was superseded at least ``retain`` ago.

    Readers see a consistent snapshot, provided they opened the table within ``retain``. Compacted files are committed
    before anything is deleted, so an interruption loses no data. Like any write, this requires exclusive write access.
    """
    if retain < timedelta(0):
        raise ValueError(f"Replaced data can't be retained for {retain}")
    usage_before = table.usage()
    table.merge_small_files(small_file_bytes)
    remaining_folders = table.reclaim(retain)
    report = MaintenanceReport(usage_before, table.usage(), remaining_folders)
    log.info(
        "%s had %d files of %d bytes and has %d of %d",
        table.path,
        *report.before,
        *report.after,
    )
    return report

"""An index of each partition's date range, used to prune partitions in date-filtered reads.

Rows are partitioned by run date, but their `date` can be any day. Each market therefore has a small
index file with the minimum and maximum date of each of its partitions. The index is only used for
pruning: a partition with no entry is always read.
"""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from py4j.protocol import Py4JJavaError

from daybook.store.folders import HadoopFileSystem

DateRange = tuple[date, date]
EMPTY_DATE_RANGE = date.max, date.min


class DateRangeIndex:
    """The date ranges of the partitions under one market's directory."""

    def __init__(self, fs: HadoopFileSystem, market_dir: str):
        self._folders = fs
        self._path = f"{market_dir}/_date_spans.json"
        try:
            text = fs.read_text(self._path) if fs.exists(self._path) else "{}"
            self._spans = json.loads(text)
        except (Py4JJavaError, ValueError):
            # The file is still being written, or its writer crashed.
            self._spans = {}

    def overlapping(
        self, partitions: Iterable[tuple], start: date | None, end: date | None
    ) -> list[tuple]:
        """Return the partitions that may contain rows dated from `start` to `end` inclusive."""
        query_range = str(start or date.min), str(end or date.max)

        def may_overlap(partition: tuple) -> bool:
            min_date, max_date = self._spans.get(
                _format_partition_key(partition), query_range
            )
            return min_date <= query_range[1] and max_date >= query_range[0]

        return list(filter(may_overlap, partitions))

    def update(self, date_ranges: Mapping[tuple, DateRange | None]) -> None:
        """Upsert date ranges. `None` removes an entry, which is required before its partition changes."""
        updates = {
            _format_partition_key(key): bounds and list(map(str, bounds))
            for key, bounds in date_ranges.items()
        }
        merged_ranges = {
            key: bounds for key, bounds in (self._spans | updates).items() if bounds
        }
        if merged_ranges != self._spans:
            self._folders.write_text(
                self._path, json.dumps(merged_ranges, sort_keys=True)
            )
            self._spans = merged_ranges


def _format_partition_key(partition: tuple) -> str:
    return "/".join(map(str, partition[1:]))

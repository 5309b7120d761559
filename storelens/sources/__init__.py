"""Reading feeds and reading or writing layer tables, CSV and exports."""

from storelens.sources.feeds import FEED_TEXT_COLUMNS, feed_columns, feed_path, read_feed, read_feeds
from storelens.sources.layers import (
    Lake,
    data_files,
    export_sorted_csv,
    path_exists,
    read_layer,
    remove_own_folder,
    scan_csv_strings,
    write_csv,
    write_layer,
)

__all__ = [
    "FEED_TEXT_COLUMNS",
    "Lake",
    "data_files",
    "export_sorted_csv",
    "feed_columns",
    "feed_path",
    "path_exists",
    "read_feed",
    "read_feeds",
    "read_layer",
    "remove_own_folder",
    "scan_csv_strings",
    "write_csv",
    "write_layer",
]

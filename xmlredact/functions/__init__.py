"""Column expressions shared by the jobs: masking, key parsing and file names."""
from xmlredact.functions.mask import MASK_PATTERN, mask_value
from xmlredact.functions.names import (
    archive_time,
    base_name,
    decode_file_uri,
    name_locator,
    push_time,
    record_name_time,
)
from xmlredact.functions.paths import (
    MaskPath,
    mask_list_column,
    parse_mask_list,
    split_steps,
)

__all__ = [
    "MASK_PATTERN",
    "MaskPath",
    "archive_time",
    "base_name",
    "decode_file_uri",
    "mask_list_column",
    "mask_value",
    "name_locator",
    "parse_mask_list",
    "push_time",
    "record_name_time",
    "split_steps",
]

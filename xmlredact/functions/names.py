"""File and folder names of booking pushes.

Push files are named ``yyyy-MM-dd HH-mm-ssZ-<locator>.xml`` (one record) or
``batch_yyyyMMdd_HHmmss_NNN.xml`` (several records); archives and their folders are
``PUSH_yyyyMMdd_HHmmss_...``.  All times are UTC.  Record lineage URIs are
percent-encoded.  Every function here is a built-in Spark expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name patterns (Java regular expressions); ``\z`` anchors at the very end of the text.
RECORD_FILE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}-[0-9]{2}-[0-9]{2})Z-(.+)\.xml\z"
BATCH_FILE = r"^batch_([0-9]{8}_[0-9]{6})_[0-9]{3}\.xml\z"
ARCHIVE_NAME = r"^PUSH_([0-9]{8}_[0-9]{6})_"
PUSH_FOLDER = r"(?:^|/)PUSH_([0-9]{8})_[0-9]{2}_[^/]*/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc(text: Column, pattern: str) -> Column:
    """Parse a zone-less time text as UTC; invalid or empty text gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def decode_file_uri(col: Column | str) -> Column:
    """Percent-decode a file URI as UTF-8; ``+``, and ``%`` without two hex digits, stay as they are."""
    stray = F.regexp_replace(_col(col), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(F.regexp_replace(stray, r"\+", "%2B"))


def base_name(col: Column | str) -> Column:
    """The part after the last ``/``."""
    return F.regexp_extract(_col(col), r"([^/]*)\z", 1)


def record_name_time(base: Column | str) -> Column:
    """UTC time of a ``yyyy-MM-dd HH-mm-ssZ-<loc>.xml`` name, else null."""
    return _utc(F.regexp_extract(_col(base), RECORD_FILE, 1), "yyyy-MM-dd HH-mm-ss")


def batch_name_time(base: Column | str) -> Column:
    """UTC time of a ``batch_yyyyMMdd_HHmmss_NNN.xml`` name, else null."""
    return _utc(F.regexp_extract(_col(base), BATCH_FILE, 1), "yyyyMMdd_HHmmss")


def push_time(base: Column | str) -> Column:
    """Push time of either file-name form."""
    return F.coalesce(record_name_time(base), batch_name_time(base))


def name_locator(base: Column | str) -> Column:
    """The locator of a single-record file name, as written; null for other names."""
    b = _col(base)
    return F.when(b.rlike(RECORD_FILE), F.regexp_extract(b, RECORD_FILE, 2))


def archive_time(archive: Column | str) -> Column:
    """UTC time carried by an archive or archive folder ``PUSH_yyyyMMdd_HHmmss_...``."""
    return _utc(F.regexp_extract(_col(archive), ARCHIVE_NAME, 1), "yyyyMMdd_HHmmss")


def push_folder_month(uri: Column | str) -> Column:
    """First day of the month of a ``PUSH_yyyyMMdd_HH_..`` folder in a lineage URI."""
    day = F.try_to_date(F.regexp_extract(_col(uri), PUSH_FOLDER, 1), "yyyyMMdd")
    return F.trunc(day, "month")

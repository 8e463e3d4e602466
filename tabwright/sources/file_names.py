"""Reversible escaping for delivered file names that are unsafe for Spark readers.

Spark skips names starting with ``_`` or ``.``, cannot parse names with a colon, and decompresses
``.gz`` files. Any path that is not known to be safe is hex-encoded below its top-level folder.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEGMENT_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,199}"
_SAFE_PATH_PATTERN = (
    rf"\A(?:{_SEGMENT_PATTERN}/){{0,20}}{_SEGMENT_PATTERN}\.(?:txt|xlsx)\z"
)
_OPENING, _CLOSING = "escaped~/", "~name"
_ESCAPED_PATH_PATTERN = rf"(?s)\A(.*){_OPENING}([0-9A-F/]*){_CLOSING}\z"


def escape_file_name(name: Column) -> Column:
    """Return a safe storage path for a file. It never resolves outside the target folder."""
    top_folder = F.regexp_extract(name, rf"\A{_SEGMENT_PATTERN}/", 0)
    hex_name = F.hex(F.substr(name, F.length(top_folder) + 1))
    # File systems limit each path segment to 255 bytes.
    hex_path = F.regexp_replace(hex_name, ".{200}", "$0/")
    escaped_path = F.concat(top_folder, F.lit(_OPENING), hex_path, F.lit(_CLOSING))
    return F.when(name.rlike(_SAFE_PATH_PATTERN), name).otherwise(escaped_path)


def unescape_file_name(path: Column) -> Column:
    """Reverse :func:`escape_file_name`. Paths that are not escaped are returned unchanged."""
    hex_name = F.replace(F.regexp_extract(path, _ESCAPED_PATH_PATTERN, 2), F.lit("/"))
    name = F.concat(
        F.regexp_extract(path, _ESCAPED_PATH_PATTERN, 1),
        F.unhex(hex_name).cast("string"),
    )
    return F.when(path.rlike(_ESCAPED_PATH_PATTERN), name).otherwise(path)

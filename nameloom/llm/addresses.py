"""Column expressions for parsing URLs into host, path, registered domain and public suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nameloom.llm.frames import ColumnOrName, column, null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Second-level labels that form a public suffix with a country-code TLD, as in co.uk and com.br.
_SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def host_suffix(host: ColumnOrName) -> Column:
    """Extract the host's public suffix, such as ``org`` or ``co.uk``.

    Returns an empty string for IP addresses and single-label hosts.
    """
    return _extract_domain_part(host, 2)


def registered_domain(host: ColumnOrName) -> Column:
    """Extract the public suffix plus the preceding label, falling back to the host if it has no suffix."""
    return F.coalesce(
        F.nullif(_extract_domain_part(host, 1), F.lit("")), _normalize_host(host)
    )


def _normalize_host(host: ColumnOrName) -> Column:
    """Strip the userinfo, trailing dot and port from a host."""
    return F.regexp_replace(
        F.substring_index(column(host), "@", -1), r"\.?(:\d*)?\z", ""
    )


def _extract_domain_part(host: ColumnOrName, group: int) -> Column:
    suffix_pattern = rf"(?:{'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}|[^.\d][^.]*+"
    return F.regexp_extract(
        _normalize_host(host), rf"(?:^|\.)([^.]++\.({suffix_pattern}))\z", group
    )

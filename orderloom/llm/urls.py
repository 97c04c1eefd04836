"""Column expressions for parsing URLs."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Top-level domains count as suffixes without being listed.
COMPOUND_SUFFIXES = frozenset(
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg "
    "com.tr com.tw edu.au gov.au gov.br gov.uk ne.jp net.au net.br or.jp org.au org.br org.uk".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A([0-9]{1,3}(\.[0-9]{1,3}){3}|\[.*\])\z"


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, or an empty string if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Return the URL path without the query or fragment, or an empty string if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def host_and_parents(host: Column | str) -> Column:
    """Return an array of the host and all its parent domains, e.g. `a.b.c`, `b.c`, `c`."""
    num_labels = F.size(F.split(host, r"\."))
    return F.transform(
        F.sequence(num_labels, F.lit(1)), lambda count: _last_labels(host, count)
    )


def _last_labels(hostname: Column | str, count: Column) -> Column:
    return F.call_function("substring_index", hostname, F.lit("."), -count)


def domain_and_suffix(
    host: Column | str, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix, ignoring user info, port and trailing dot.

    An IP address is returned as the domain, with an empty suffix.
    """
    hostname = F.regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_lengths = [
        F.when(F.substring_index(hostname, ".", -length).isin(sorted(suffixes)), length)
        for length in lengths
    ]
    num_suffix_labels = F.coalesce(*matched_lengths, F.lit(1))
    is_ip_address = hostname.rlike(_IP_ADDRESS_PATTERN)
    domain = F.when(is_ip_address, hostname).otherwise(
        _last_labels(hostname, num_suffix_labels + 1)
    )
    return domain, F.when(is_ip_address, "").otherwise(
        _last_labels(hostname, num_suffix_labels)
    )

"""Column expressions that take web addresses apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host in lower case without user, port and final dot; NULL without one."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    name = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(:\d*)?\s*$", ""))
    return F.when(name != "", name)


def path(url: Column) -> Column:
    """The path, from its first slash, without query and fragment; "/" if there is none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#\\]*(/[^?#]*)", 1)
    return F.when(found != "", found).otherwise("/")


def canonical(url: Column) -> Column:
    """An address under which captures of one page meet; NULL without a host.

    Scheme, "www.", default ports, fragments, final slashes and the order of
    query parameters don't matter.
    """
    port = F.regexp_extract(url, r"://[^/?#\\]*:(\d+)(?:[/?#]|\s*$)", 1)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    parameters = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: F.trim(p) != "")), "&")
    return F.concat(F.regexp_replace(host(url), r"^www\d?\.(?=.*\.)", ""),
                    F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
                    F.regexp_replace(path(url), r"/+\s*$", ""),
                    F.when(parameters == "", "").otherwise(F.concat(F.lit("?"), parameters)))

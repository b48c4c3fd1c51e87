"""Column expressions that parse URLs without raising errors. Nulls and strings without ``://`` yield empty parts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII letters."""
    host = coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))

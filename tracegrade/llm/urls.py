"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

# Common multi-label public suffixes. Pass the full Public Suffix List if more are needed.
COMPOUND_SUFFIXES = tuple(
    """ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr edu.au gov.uk net.au
    org.au org.uk""".split()
)

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z_]+|gclid|fbclid|msclkid)(=|$)"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if null or no ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url, r"://([^/?#]*+)([^?#]*+)\??([^#]*+)", group_index), lit("")
    )


def extract_site(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")


def extract_suffix(
    site: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return a site's longest matching compound suffix, falling back to its last label. Empty for an IP address."""
    suffix = substring_index(site, ".", -1)
    for n_labels in sorted({compound.count(".") + 1 for compound in compound_suffixes}):
        candidate = substring_index(site, ".", -n_labels)
        suffix = when(candidate.isin(*compound_suffixes), candidate).otherwise(suffix)
    return when(site.rlike(r"^([\d.]++|\[.*\])\z"), "").otherwise(suffix)


def extract_domain(site: Column, suffix: Column) -> Column:
    """Return the registered domain (the suffix plus one label). An IP address is returned unchanged."""
    n_labels = size(split(suffix, r"\.")) + 1
    return when(suffix == "", site).otherwise(
        call_function("substring_index", site, lit("."), -n_labels)
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if its scheme or host is missing.

    Lowercases the scheme and host. Removes user info, the default port, the fragment, tracking parameters and the angle
    brackets used by older archives. An empty path becomes ``/``, and the remaining query parameters are sorted.
    """
    url = btrim(url, lit("<> \t"))
    scheme = ascii_lower(regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*+)://", 1))
    host = extract_host(url)
    port = regexp_extract(host, r"(:\d++)\z", 1)
    port = when(concat(scheme, port).isin("http:80", "https:443"), "").otherwise(port)
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(
        scheme,
        lit("://"),
        extract_site(host),
        port,
        regexp_replace(extract_path(url), r"^\z", "/"),
    )
    return when((scheme != "") & (host != ""), concat_ws("?", base_url, query))

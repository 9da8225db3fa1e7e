"""URL and header parsing that is as lenient as a web server's: malformed input never raises."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_MALFORMED_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
# Java would collapse the three bytes of an encoded surrogate into one replacement character.
_SURROGATE_LEAD_BYTE = "(?i)%ED(?=%[AB][0-9A-F])"


def percent_decode(text: Column) -> Column:
    """Percent-decode as UTF-8, keeping ``+`` and malformed escapes. Invalid bytes become U+FFFD."""
    sanitized = F.regexp_replace(text, _MALFORMED_ESCAPE_PATTERN, "%25")
    sanitized = F.regexp_replace(sanitized, _SURROGATE_LEAD_BYTE, "%FF")
    decoded = F.url_decode(F.replace(sanitized, F.lit("+"), F.lit("%2B")))
    # Fast path: most values have no escapes other than %20 and can skip the regexes.
    spaces_decoded = F.replace(text, F.lit("%20"), F.lit(" "))
    return (
        F.when(~text.contains("%"), text)
        .when(spaces_decoded.contains("%"), decoded)
        .otherwise(spaces_decoded)
    )


def extract_url_path(url: Column | str) -> Column:
    """Extract and decode the part of a URL before the first ``?``."""
    return percent_decode(F.substring_index(url, "?", 1))


def extract_encoded_param(url: Column | str, name: str) -> Column:
    """Extract the first value of the query parameter ``name``, ready for ``percent_decode``.

    Returns null if the parameter is absent and an empty string if it has no value. A ``+`` becomes
    a space. ``name`` must be ASCII, but may be percent-encoded in the URL.
    """
    name_pattern = "".join(
        f"(?:{re.escape(char)}|(?i:%{ord(char):02x}))" for char in name
    )
    param_pattern = rf"(?s)^[^?]*+\?(?:.*?&)??{name_pattern}(?:=([^&]*)|&|\z)"
    value = F.get(F.regexp_extract_all(url, F.lit(param_pattern), 1), 0)
    return F.when(F.contains(url, F.lit("?")), F.replace(value, F.lit("+"), F.lit(" ")))


def extract_session_id(cookie: Column | str) -> Column:
    """Extract the first ``session_id`` from a Cookie header, or null if it is absent or empty."""
    return F.nullif(
        F.regexp_extract(cookie, "(?:^|;) *session_id=([^;]*)", 1), F.lit("")
    )


def host_domain(host: Column | str) -> Column:
    """Return the last two labels of a Host header, with the port removed and ASCII lowercased."""
    lowercased = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.substring_index(F.regexp_replace(lowercased, r":[0-9]+\z", ""), ".", -2)

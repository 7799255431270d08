"""Parse verdicts from the fake-news model's replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.binding import bind, built_once
from newssift.functions.strict_json import parse_json

_VERDICT_WORD = "fake"
_ECHO_FIELD = "text"

# The parser returns nested values as JSON text, with control characters and emoji escaped.
# An escape ending in "f" or "fa" could cause a false match on the verdict word, so each is first replaced with "\n".
_PRESERVED_ESCAPE = r"\\(?:[\\f]|u(?:00[01]|[dD][89a-fA-F]\p{XDigit})\p{XDigit})|[\x{10000}-\x{10FFFF}](?<!\\.)"

# Skip parsing replies that contain neither the verdict word nor an escape that could encode one of its letters.
# U+212A (Kelvin sign) lowercases to "k". Sharing the leading character class avoids trying both cases at every position.
_FAKE_PREFILTER_PATTERN = r"[Ff\\](?:[Aa][Kk\x{212A}][Ee]|u(?:00[46]|212[Aa]))"


def is_flagged(reply: str) -> Column:
    """Check whether the ``reply`` column flags the article as fake. Missing or malformed replies return false."""
    return F.coalesce(
        F.when(F.col(reply).rlike(_FAKE_PREFILTER_PATTERN), read_verdict(reply)),
        F.lit(False),
    )


@built_once
def read_verdict(reply: str) -> Column:
    """Return whether the ``reply`` column contains "fake" (case-insensitive), or null if it is not valid JSON.

    Reply formats vary between models, so this is a plain substring match and "not fake" counts as fake. For a JSON
    object, the top-level keys and the field that echoes the request are ignored.
    """
    text = F.regexp_replace(reply, _PRESERVED_ESCAPE, r"\\n")

    def contains_fake(value: Column) -> Column:
        return F.coalesce(F.lower(value).contains(_VERDICT_WORD), F.lit(False))

    entries = F.map_entries(parse_json(text, "map<string, string>")["value"])
    object_verdict = F.exists(
        entries,
        lambda entry: (entry["key"] != _ECHO_FIELD) & contains_fake(entry["value"]),
    )
    non_object_verdict = bind(
        parse_json(text, "string"),
        lambda parsed: F.when(parsed.isNotNull(), contains_fake(parsed["value"])),
    )
    return F.when(F.col(reply).rlike(r"\A\s*\{"), object_verdict).otherwise(
        non_object_verdict
    )

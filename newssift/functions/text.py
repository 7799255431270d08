"""Column expressions for plain text. Lengths are measured in code points."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_LENGTH = 200
MIN_HEADLINE_LENGTH = 20

_SPACE = r"\p{IsWhite_Space}"


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def summarize(text: Column | str, length: int = SUMMARY_LENGTH) -> Column:
    """Truncate the text to ``length`` and append "...", even if nothing was removed."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def build_model_input(
    title: Column | str = "title", summary: Column | str = "summary"
) -> Column:
    """Format the model input as "<title>. <summary>", substituting "None" for nulls."""
    null_placeholder = F.lit("None")
    return F.concat(
        F.coalesce(title, null_placeholder),
        F.lit(". "),
        F.coalesce(summary, null_placeholder),
    )


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_title(title: Column | str) -> Column:
    """Lowercase a title and collapse its whitespace so that republished copies compare equal."""
    return F.trim(F.regexp_replace(F.lower(title), f"{_SPACE}+", " "))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of letters, preserving order and duplicates."""
    # Lowercasing can introduce combining marks, so replace non-letters first.
    normalized = F.lower(F.regexp_replace(text, r"\P{L}+", " "))
    return F.array_remove(F.split(normalized, " "), "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in the text."""
    return F.array_distinct(words(text))


def literal_map(entries: Mapping[str, str]) -> Column:
    """Build a constant map from a single Spark literal, regardless of the number of entries."""
    return F.from_json(F.lit(json.dumps(entries)), "map<string, string>")


def digest(*texts: Column | str) -> Column:
    """Hash the texts into a 16-byte key for use in shuffles and state. Nulls and empty strings hash differently."""
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.unhex(F.substring(F.sha2(F.concat(*length_prefixed), 256), 1, 32))

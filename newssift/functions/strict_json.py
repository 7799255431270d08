"""JSON parsing that accepts exactly one standard JSON value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.binding import bind

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_START_MARKER = "opening"
_DEFAULT_SENTINEL_KEY = "~"
# Every JSON string encoding of the default sentinel key starts with one of these prefixes.
_USUAL_SEAL_AS_IS = '"~"'
_USUAL_SEAL_ESCAPED = r'"\u007'

_NON_STRING_VALUE = r'"\s*+:\s*+[-0-9\[{]'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,}\]])"
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})'


def parse_json(text: Column, value_type: str) -> Column:
    """Parse text as ``struct<value: value_type>``, returning null unless the entire text is valid JSON of that type.

    JSON ``null`` is valid for every type and yields a null ``value``. ``from_json`` ignores anything after the first
    value, so the text is wrapped in an envelope that must parse intact. The envelope ends with a sentinel key that
    does not occur in the text. Spark's parser rejects values nested more than 1,000 levels deep.
    """

    def parse(content: Column, sentinel: Column) -> Column:
        def unwrap(parsed: Column) -> Column:
            envelope = parsed["envelope"]
            is_intact = parsed["corrupt"].isNull() & (
                F.map_keys(envelope) == F.array(F.lit(_START_MARKER), sentinel)
            )
            return F.when(is_intact, F.struct(envelope[_START_MARKER].alias("value")))

        wrapped = F.concat(
            F.lit(f'{{"envelope":{{"{_START_MARKER}":'),
            content,
            F.lit(',"'),
            sentinel,
            F.lit('":null}}'),
        )
        return bind(
            F.from_json(
                wrapped, f"envelope map<string, {value_type}>, corrupt string", _OPTIONS
            ),
            unwrap,
        )

    return bind(
        text,
        lambda content: bind(
            _sentinel_key(content), lambda sentinel: parse(content, sentinel)
        ),
    )


def _sentinel_key(text: Column) -> Column:
    """Return a key absent from the text: a constant if possible, otherwise the text's hash, which it cannot spoof.

    The parser copies its symbol table whenever it encounters a new key, so using a unique key per row is slow.
    """
    may_collide = text.contains(_USUAL_SEAL_AS_IS) | text.contains(_USUAL_SEAL_ESCAPED)
    return F.when(may_collide, F.md5(text)).otherwise(_DEFAULT_SENTINEL_KEY)


def extract_json_fields(document: Column, field_names: Sequence[str]) -> Column:
    """Extract the given fields into a struct, returning null if the document is not a JSON object.

    Non-string values are returned as compact JSON text, with numbers preserved exactly as written.
    """
    schema = f"struct<{', '.join(f'{name}: string' for name in field_names)}>"

    def parse_fields(text: Column, marker: Column) -> Column:
        # The parser would convert numbers to doubles, so encode them as marker-delimited strings first.
        marked_text = F.regexp_replace(
            text, F.lit(_UP_TO_NUMBER), F.format_string('$1"%s<$2>%s"', marker, marker)
        )
        marker_pattern = F.format_string('"?%s<|>%s"?', marker, marker)

        def strip_markers(fields: Column) -> Column:
            restored = F.struct(
                *(
                    F.regexp_replace(fields[name], marker_pattern, F.lit("")).alias(
                        name
                    )
                    for name in field_names
                )
            )
            return F.when(marker.isNull() | fields.isNull(), fields).otherwise(restored)

        return bind(
            parse_json(F.when(marker.isNull(), text).otherwise(marked_text), schema)[
                "value"
            ],
            strip_markers,
        )

    def parse_with_marker(text: Column) -> Column:
        return bind(
            F.when(text.rlike(_NON_STRING_VALUE), F.md5(text)),
            lambda marker: parse_fields(text, marker),
        )

    return bind(document, parse_with_marker)


def is_valid_json(text: Column) -> Column:
    """Check whether the entire text is a single valid JSON value of any type. Null input returns false."""
    return parse_json(text, "string").isNotNull()

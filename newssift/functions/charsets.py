"""Charset detection and decoding for fetched payloads. Invalid bytes are replaced with U+FFFD instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECLARATION_BYTES = 1024
_UTF8_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_CHARSET_DECLARATION_PATTERN = (
    r"(?i)(?:<\?xml\s[^>]*?\bencoding|<meta\s[^>]*?\bcharset)"
    r"""\s*=\s*["']?\s*(iso-8859-1|windows-1252)(?![\w-])"""
)

# The only byte range where windows-1252 differs from ISO-8859-1.
_C1_BYTES = bytes(range(0x80, 0xA0))
C1_CONTROLS = _C1_BYTES.decode("iso-8859-1")
C1_IN_WINDOWS_1252 = _C1_BYTES.decode("windows-1252", errors="replace")


def declared_charset(body: Column) -> Column:
    """Detect ISO-8859-1 or windows-1252 from an XML declaration or HTML meta tag near the top, else use ``utf-8``."""
    head = F.decode(F.substring(body, 1, _DECLARATION_BYTES), "iso-8859-1")
    return F.coalesce(
        F.lower(
            F.get(F.regexp_extract_all(head, F.lit(_CHARSET_DECLARATION_PATTERN), 1), 0)
        ),
        F.lit("utf-8"),
    )


def decode_utf8(data: Column) -> Column:
    """Decode a binary column as UTF-8."""
    return F.make_valid_utf8(data.cast("string"))


def decode_body(body: Column, charset: Column) -> Column:
    """Decode a response body, stripping any leading byte order mark (BOM). Null becomes an empty string."""
    bom_length = len(_UTF8_BYTE_ORDER_MARK)
    has_bom = F.substring(body, 1, bom_length) == F.lit(_UTF8_BYTE_ORDER_MARK)
    data = F.when(has_bom, F.substr(body, F.lit(bom_length + 1))).otherwise(body)
    latin1_text = F.decode(data, "iso-8859-1")
    text = (
        F.when(charset == "iso-8859-1", latin1_text)
        .when(
            charset == "windows-1252",
            F.translate(latin1_text, C1_CONTROLS, C1_IN_WINDOWS_1252),
        )
        .otherwise(decode_utf8(data))
    )
    return F.coalesce(text, F.lit(""))

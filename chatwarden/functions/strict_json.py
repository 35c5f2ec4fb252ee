"""Strict parsing and compact serialisation of flat JSON objects.

`from_json` accepts duplicate keys and trailing text, and parses decimals as doubles, which loses
the microseconds of an epoch timestamp. These expressions use the VARIANT parser instead.

That parser has its own limits. It rejects strings of over 20 million characters, numbers of over
1,000 digits and nesting of about 1,000 levels, even in unknown members. Such a record is treated
as malformed and quarantined with its raw value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatwarden.functions.times import SECOND

_WHITE_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?\d[\d.eE+-]*+"
_EPOCH_TIME = r"-?\d++(?:\.\d++)?(?:[eE][+-]?\d{1,3})?"
_ISO_TIME = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)

# Epoch seconds at which the years 1 and 10000 begin.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def is_json_null(raw: Column) -> Column:
    """Check whether a raw value is SQL NULL or the JSON literal `null`."""
    return raw.isNull() | raw.rlike(rf"^{_WHITE_SPACE}null{_WHITE_SPACE}\z")


def parse_with_checksum(raw: Column) -> Column:
    """Parse `[<raw>,<checksum of raw>]` as a VARIANT, returning null for invalid JSON.

    The parser ignores anything after the first value. The checksum is the second element only if
    `raw` is exactly one value, which `is_object` verifies.
    """
    checksum = F.xxhash64(raw).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), checksum, F.lit("]")))


def is_object(raw: Column, parsed: Column) -> Column:
    """Check whether `raw` is exactly one JSON object with no duplicate keys."""
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(raw)
    )
    return checksum_matches & (raw.startswith("{") | raw.rlike(rf"^{_WHITE_SPACE}\{{"))


def member_text(parsed: Column, name: str) -> Column:
    """Extract a member of any type as a string. Numbers are normalised: `1.50` becomes `1.5`."""
    return F.try_variant_get(parsed, f"$[0].{name}", "string")


def is_nested(parsed: Column, name: str, text: Column) -> Column:
    """Check whether a member is an object or array, given its `member_text`; never null."""
    type_name = F.schema_of_variant(
        F.try_variant_get(parsed, f"$[0].{name}", "variant")
    )
    return F.when(text.substr(1, 1).isin("{", "["), type_name != "STRING").otherwise(
        False
    )


def raw_member_text(raw: Column, name: str, text: Column) -> Column:
    """Return a `member_text` value, reparsing `raw` for numbers to keep their original format."""
    quoted = F.regexp_replace(raw, rf'(\w"\s*:\s*)({_NUMBER})', '$1"$2"')
    verbatim = F.try_variant_get(F.try_parse_json(quoted), f"$.{name}", "string")
    # Numbers sort between `-` and `:`, so the range check short-circuits the regex for most values.
    is_numeric = text.between("-", ":") & text.rlike(rf"^{_NUMBER}\z")
    return F.when(is_numeric | text.isin("Infinity", "-Infinity"), verbatim).otherwise(
        text
    )


def parse_time(text: Column) -> Column:
    """Parse ISO-8601 with a zone, or epoch seconds, truncated to microseconds; null if invalid."""
    with_seconds = F.when(text.substr(17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    # Truncate the digits first so the cast cannot round up to the next microsecond.
    seconds = F.regexp_replace(text, r"(\.\d{6})\d+\z", "$1").try_cast("decimal(30,18)")
    return F.when(
        text.rlike(rf"^{_ISO_TIME}\z"), with_seconds.try_cast("timestamp")
    ).when(
        text.rlike(rf"^{_EPOCH_TIME}\z"),
        F.timestamp_micros((seconds * SECOND).cast("bigint")),
    )


def is_in_timestamp_range(time: Column) -> Column:
    """Check whether a timestamp falls within the years 1 to 9999; false for null."""
    return time.isNotNull() & F.unix_seconds(time).between(
        _MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS_EXCLUSIVE - 1
    )


def json_object(**members: Column) -> Column:
    """Serialise the members to compact JSON, preserving their order and including nulls."""
    fields = [value.alias(name) for name, value in members.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

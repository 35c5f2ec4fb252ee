"""Pure-Python reference implementations that process one character or record at a time."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import regex

_WORD_CHARACTER = r"[\p{Alphabetic}\p{M}\p{Nd}\p{Pc}\p{Join_Control}]"


def tokens(text):
    return [token.lower() for token in regex.findall(_WORD_CHARACTER + "+", text or "")]


def utf16_length(text):
    return len(text.encode("utf-16-le")) // 2


def _case_fold(text):
    upper_chars = [char.upper() if len(char.upper()) == 1 else char for char in text]
    return [char.lower()[0] for char in upper_chars]


def _is_word_boundary(text, index):
    adjacent_chars = text[max(index - 1, 0) : index], text[index : index + 1]
    before, after = (
        bool(regex.match(_WORD_CHARACTER, char)) for char in adjacent_chars
    )
    return before != after


def mask(text, entries):
    for entry in sorted(filter(None, entries), key=str.encode):
        result, start = "", 0
        while start < len(text):
            end = start + len(entry)
            is_match = _case_fold(text[start:end]) == _case_fold(entry)
            if (
                is_match
                and _is_word_boundary(text, start)
                and _is_word_boundary(text, end)
            ):
                result = result + "*" * utf16_length(entry)
                start = end
            else:
                result, start = result + text[start], start + 1
        text = result
    return text


def active_keys(log, as_of=None):
    """Return the active keys in a list of log records, optionally as of a given timestamp."""
    records = sorted(record for record in log if as_of is None or record[4] <= as_of)
    latest_values = {key: value for _, _, key, value, _ in records}
    return {
        key
        for key, value in latest_values.items()
        if key is not None and value == "true"
    }


def _raise_invalid(value):
    raise ValueError(value)


def _reject_duplicate_keys(pairs):
    return dict(pairs) if len(dict(pairs)) == len(pairs) else _raise_invalid(pairs)


def _coerce_to_text(value):
    if isinstance(value, dict | list):
        _raise_invalid(value)
    return json.dumps(value) if isinstance(value, bool) else value


def _parse_timestamp(text):
    if regex.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?", text):
        return datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=int(Decimal(text) * 10**6)
        )
    tz_pattern = r"(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?|[+-]18(:?00)?)"
    if regex.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?" + tz_pattern, text):
        return datetime.fromisoformat(text).astimezone(UTC)
    return _raise_invalid(text)


def decode_message(value):
    """Parse a JSON message into `(id, text, timestamp)`, or return None if it is invalid."""
    try:
        body = json.loads(
            value,
            object_pairs_hook=_reject_duplicate_keys,
            parse_int=str,
            parse_float=str,
            parse_constant=_raise_invalid,
        )
        if not isinstance(body, dict):
            return None
        message_id, text, timestamp = (
            _coerce_to_text(body.get(name)) for name in ("id", "text", "timestamp")
        )
        return (
            message_id,
            text,
            None if timestamp is None else _parse_timestamp(timestamp),
        )
    except (ValueError, OverflowError):
        return None

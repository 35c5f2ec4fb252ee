"""Column expressions for block keys, order IDs and content hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_key(
    recipient: Column | str = "recipient_id", sender: Column | str = "sender_id"
) -> Column:
    """Build the `recipient:sender` join key that matches messages to blocks.

    A null ID is written as `null` and nothing is escaped, so keys of different pairs can collide.
    """
    return F.concat_ws(
        ":", F.coalesce(recipient, F.lit("null")), F.coalesce(sender, F.lit("null"))
    )


def is_well_formed_key(key: Column | str) -> Column:
    """Check whether a block key has exactly one colon, with text on both sides."""
    return F.rlike(key, F.lit(r"^[^:]++:[^:]++\z"))


def extract_blocker_id(key: Column | str) -> Column:
    """Extract the ID of the user who set the block (the part of the key before the colon)."""
    return F.substring_index(key, ":", 1)


def extract_blocked_id(key: Column | str) -> Column:
    """Extract the ID of the blocked sender (the part of the key after the colon)."""
    return F.substring_index(key, ":", -1)


def is_unambiguous_key(key: Column | str) -> Column:
    """Check whether a block key unambiguously identifies two different users."""
    return is_well_formed_key(key) & (
        extract_blocker_id(key) != extract_blocked_id(key)
    )


def normalise_key(key: Column | str) -> Column:
    """Lowercase a block key and remove its spaces."""
    return F.lower(F.replace(key, F.lit(" ")))


def is_valid_order_id(order_id: Column | str) -> Column:
    """Check whether an ID is in UUID format (8-4-4-4-12 hex digits, any case); false for null."""
    uuid_pattern = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
    return F.coalesce(F.rlike(order_id, F.lit(uuid_pattern)), F.lit(False))


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 digest, to shuffle in place of the text when only equality matters."""
    return F.unhex(F.sha2(text, 256))

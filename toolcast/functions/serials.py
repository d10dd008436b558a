"""Clean serial numbers typed or scanned by sellers, and decode those reported by devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from toolcast.functions.common import to_column, regex_full_match

SERIAL_LENGTH = 12
SERIAL_CHARACTER = "[A-Z0-9]"

# Serial formats found on orders: the used-device marker, punctuation to strip, first-group lengths
# when hyphens only group the characters, lengths of a serial padded with extra punctuation,
# the minimum length of a scanned (hex) serial, and the separators within a scanned serial.
USED_MARKER = "USED"
PUNCTUATION = "-_+=.`/;*~"
FIRST_GROUP_LENGTHS = (3, 6, 7)
PADDED_LENGTHS = (13, 14)
MIN_SCAN_LENGTH = 20
SCAN_SEPARATORS = "-. "


def without(text: Column | str, substring: str) -> Column:
    """Remove all occurrences of `substring` from the text."""
    return F.replace(text, F.lit(substring))


def decode_hex(encoded: Column | str) -> Column:
    """Decode a hex string as UTF-8; null for an odd length, non-hex characters or invalid UTF-8."""
    return F.when(
        F.length(encoded) % 2 == 0, F.try_validate_utf8(F.unhex(encoded).cast("string"))
    )


def validate_serial(text: Column | str) -> Column:
    """Return the text if it is exactly 12 characters from A-Z and 0-9, otherwise null."""
    return F.regexp_substr(text, F.lit(rf"\A{SERIAL_CHARACTER}{{{SERIAL_LENGTH}}}\z"))


def decode_device_serial(encoded: Column | str) -> Column:
    """Decode and uppercase a hex-encoded device serial; null if the result is not a valid serial."""
    return validate_serial(F.upper(decode_hex(encoded)))


def normalise_serial_text(serial: Column | str) -> Column:
    """Remove spaces from an entered serial and convert it to uppercase."""
    return F.upper(without(serial, " "))


def clean_raw_serial(serial: Column | str) -> Column:
    """First cleaning step: remove spaces and `USED_MARKER` (case-sensitive), then convert to uppercase."""
    return F.upper(without(without(serial, " "), USED_MARKER))


def extract_serial(raw_serial: Column | str) -> Column:
    """Second cleaning step: extract the serial from any surrounding text.

    Hyphens that only group the serial's characters are stripped as punctuation. Otherwise they
    delimit a prefix or suffix, and the longer of the first two parts is taken as the serial.
    """
    raw_serial = to_column(raw_serial)
    has_hyphen = raw_serial.contains("-")
    first_part, second_part = (
        F.split_part(raw_serial, F.lit("-"), F.lit(part_num)) for part_num in (1, 2)
    )
    should_strip = F.when(
        has_hyphen, F.length(first_part).isin(*FIRST_GROUP_LENGTHS)
    ).otherwise(F.length(raw_serial).isin(*PADDED_LENGTHS))
    longer_part = F.when(
        F.length(first_part) > F.length(second_part), first_part
    ).otherwise(second_part)
    return F.when(should_strip, _strip_and_truncate(raw_serial, PUNCTUATION)).otherwise(
        longer_part
    )


def finalise_serial(extracted_serial: Column | str) -> Column:
    """Final cleaning step: keep 12-character values unchanged and decode hex scans; otherwise return null."""
    length = F.length(extracted_serial)
    decoded_serial = F.upper(
        _strip_and_truncate(decode_hex(extracted_serial), SCAN_SEPARATORS)
    )
    is_scan = (length >= MIN_SCAN_LENGTH) & regex_full_match(
        decoded_serial, f"{SERIAL_CHARACTER}*"
    )
    return F.when(length == SERIAL_LENGTH, to_column(extracted_serial)).when(
        is_scan, decoded_serial
    )


def _strip_and_truncate(text: Column, characters: str) -> Column:
    return F.substring(F.translate(text, characters, ""), 1, SERIAL_LENGTH)

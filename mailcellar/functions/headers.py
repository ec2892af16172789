"""Parse envelope fields from raw message headers. Malformed headers produce empty values instead of errors."""

import re
from datetime import UTC
from email.errors import MessageError
from email.header import decode_header, make_header
from email.utils import getaddresses, parsedate_to_datetime

from mailcellar.functions import mime
from mailcellar.schemas import ADDRESSES

ENVELOPE_SCHEMA = f"""struct<
    sent_seconds: bigint, message_id: array<string>, from_addrs: {ADDRESSES}, to_addrs: {ADDRESSES},
    cc_addrs: {ADDRESSES}, subject: string>"""

_MESSAGE_ID = re.compile(r"<([^<>]+)>")


def envelope(message: bytes) -> tuple:
    """Extract the ``ENVELOPE_SCHEMA`` fields from a message, decoding RFC 2047 encoded words."""
    headers = mime.parse_top_level_headers(message)
    return (
        _parse_epoch_seconds(headers.get("date", "")),
        _MESSAGE_ID.findall(headers.get("message-id", "")),
        *(_parse_addresses(headers.get(name, "")) for name in ("from", "to", "cc")),
        _decode_header_text(headers["subject"]) if "subject" in headers else None,
    )


def _parse_epoch_seconds(date_header: str) -> int | None:
    try:
        sent_at = parsedate_to_datetime(date_header)
        return int(
            sent_at.replace(tzinfo=sent_at.tzinfo or UTC).astimezone(UTC).timestamp()
        )
    except (ValueError, OverflowError):
        return None


def _parse_addresses(header: str) -> list[tuple[str | None, str]]:
    try:
        return [
            (_decode_header_text(name) or None, email)
            for name, email in getaddresses([header])
            if email
        ]
    except RecursionError:
        return []


def _decode_header_text(text: str) -> str:
    try:
        return str(make_header(decode_header(text))).encode(errors="replace").decode()
    except (LookupError, MessageError, ValueError):
        return text

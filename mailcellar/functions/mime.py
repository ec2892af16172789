"""Parse and decode the MIME parts of a raw message. Malformed input yields fewer parts instead of an error.

Parts are extracted with byte searches because the standard library's parser visits every line of every
attachment, which would dominate indexing time.
"""

import binascii
import codecs
import hashlib
import re
from collections.abc import Iterator
from email.message import Message
from typing import NamedTuple

_MESSAGE_START = re.compile(rb"[!-9;-~]+:|\r?\n")
_HEADER_BLOCK = re.compile(rb"(?:[!-9;-~]++:.*+(?:\n[ \t].*+)*\n?)*(?:\r?\n)?")
_CONTENT_HEADER = re.compile(
    rb"\n(?i:content-(type|disposition|transfer-encoding)):(.*+(?:\n[ \t].*+)*)"
)
_ANY_HEADER = re.compile(rb"\n([!-9;-~]++):(.*+(?:\n[ \t].*+)*)")
_REPLY_HEADER = re.compile(
    rb"\n(?:in-reply-to|references):(.*(?:\n[ \t].*)*)", re.IGNORECASE
)
# An unclosed bracket consumes the rest of the header, which avoids quadratic time when there are many of them.
_BRACKETED = re.compile(r"<(?:([^>]*)>|.*)")
_PARAMETER = re.compile(rb';\s*([^\s;=]+)\s*=\s*(?:"([^"]*)"|([^\s;]*))')
_LEADING_WORD = re.compile(rb"\s*([^\s;(]*)")
_DELIMITER_END = re.compile(rb"(--)?[ \t]*\r?(?:\n|\Z)")
_NOT_BASE64 = re.compile(rb"[^A-Za-z0-9+/]")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")

# Python codecs that decode bytes to text but are not character sets.
_NON_CHARSET_CODECS = {
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
}


class MimePart(NamedTuple):
    """A message or one of its parts. ``headers`` holds the ``Content-*`` headers without that prefix."""

    media_type: str
    is_attachment: bool
    headers: dict[bytes, bytes]
    encoded: bytes

    def parameter(self, name: bytes) -> bytes:
        for key, quoted, unquoted in _PARAMETER.findall(self.headers.get(b"type", b"")):
            if key.lower() == name:
                return quoted or unquoted
        return b""

    def payload(self) -> bytes:
        """Return the payload bytes, decoded according to ``Content-Transfer-Encoding``."""
        encoding = _parse_leading_token(self.headers.get(b"transfer-encoding", b""))
        if encoding == "quoted-printable":
            return binascii.a2b_qp(self.encoded)
        if encoding != "base64":
            return self.encoded
        try:
            return binascii.a2b_base64(self.encoded + b"==")
        except binascii.Error:
            base64_chars = _NOT_BASE64.sub(b"", self.encoded)
            return binascii.a2b_base64(base64_chars[: len(base64_chars) // 4 * 4])

    def text(self) -> str:
        return _decode(
            self.payload(), self.parameter(b"charset").decode(errors="replace")
        )

    def file_name(self) -> str | None:
        """Return the ``filename`` from ``Content-Disposition``, unquoted and decoded per RFC 2231."""
        header_message = Message()
        header_message["disposition"] = _unfold(self.headers.get(b"disposition", b""))
        try:
            name = header_message.get_param("filename", header="disposition")
        except (TypeError, ValueError):
            return None
        if not isinstance(name, tuple):
            return name
        charset, _language, octets = name
        return _decode(octets.encode("latin-1", "replace"), charset)


def iter_leaf_parts(message: bytes) -> Iterator[MimePart]:
    """Yield the leaf parts in order of appearance, skipping embedded messages and their contents."""
    stack = [message] if _MESSAGE_START.match(message) else []
    while stack:
        part = _parse_part(stack.pop())
        if part.media_type.startswith("multipart/"):
            stack.extend(
                reversed(_split_multipart(part.encoded, part.parameter(b"boundary")))
            )
        elif not part.media_type.startswith("message/"):
            yield part


def body_html(message: bytes) -> str:
    """Return the first HTML body, falling back to the first plain-text body as HTML, then to an empty string."""
    plain_part = None
    for part in iter_leaf_parts(message):
        if part.is_attachment:
            continue
        if part.media_type == "text/html":
            return part.text()
        if part.media_type == "text/plain" and plain_part is None:
            plain_part = part
    if plain_part is None:
        return ""
    escaped = (
        plain_part.text().replace("\r", "").replace("<", "&lt;").replace("\n", "<br/>")
    )
    return f"<html><body>{escaped}</body></html>"


def attachments(message: bytes) -> list[tuple[str, str | None, int, str]]:
    """Return the media type, file name, decoded size and MD5 of each attachment."""
    decoded_parts = (
        (part, part.payload())
        for part in iter_leaf_parts(message)
        if part.is_attachment
    )
    return [
        (part.media_type, part.file_name(), len(data), hashlib.md5(data).hexdigest())
        for part, data in decoded_parts
    ]


def reply_tags(message: bytes) -> list[str]:
    """Return the message ids in the top-level ``In-Reply-To`` and ``References`` headers, without angle brackets."""
    headers = _REPLY_HEADER.findall(b"\n" + _HEADER_BLOCK.match(message)[0])
    return [
        message_id
        for header in headers
        for message_id in _BRACKETED.findall(_unfold(header))
        if message_id
    ]


def parse_top_level_headers(message: bytes) -> dict[str, str]:
    """Return the unfolded top-level headers keyed by lowercase name, keeping the first of any duplicates."""
    headers = _ANY_HEADER.findall(b"\n" + _HEADER_BLOCK.match(message)[0])
    return {
        name.decode().lower(): _unfold(value).strip()
        for name, value in reversed(headers)
    }


def _decode(data: bytes, charset: str | None) -> str:
    """Decode bytes to valid Unicode, falling back to UTF-8 if the charset is missing or unknown."""
    try:
        codec = codecs.lookup(charset or "utf-8").name
        text = data.decode(
            "utf-8" if codec in _NON_CHARSET_CODECS else codec, "replace"
        )
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def _unfold(header: bytes) -> str:
    return header.translate(None, b"\r\n").decode(errors="replace")


def _parse_leading_token(header: bytes) -> str:
    return _LEADING_WORD.match(header)[1].lower().decode(errors="replace")


def _parse_part(raw: bytes) -> MimePart:
    header_end = _HEADER_BLOCK.match(raw).end()
    headers = {
        name.lower(): value
        for name, value in reversed(_CONTENT_HEADER.findall(b"\n" + raw[:header_end]))
    }
    media_type = _parse_leading_token(headers.get(b"type", b""))
    is_attachment = (
        b"disposition" in headers
        and _parse_leading_token(headers[b"disposition"]) == "attachment"
    )
    return MimePart(
        media_type if media_type.count("/") == 1 else "text/plain",
        is_attachment,
        headers,
        raw[header_end:],
    )


def _split_multipart(body: bytes, boundary: bytes) -> list[bytes]:
    """Split a multipart body on its boundary lines. Without a closing delimiter, the last part runs to the end."""
    if not boundary:
        return []
    body, delimiter = b"\n" + body, b"\n--" + boundary
    parts, start = [], None
    delimiter_pos = body.find(delimiter)
    while delimiter_pos >= 0:
        line_end = _DELIMITER_END.match(body, delimiter_pos + len(delimiter))
        if line_end:
            if start is not None:
                parts.append(body[start:delimiter_pos].removesuffix(b"\r"))
            if line_end[1]:
                return parts
            start = line_end.end()
        delimiter_pos = body.find(delimiter, delimiter_pos + 1)
    return parts if start is None else [*parts, body[start:]]

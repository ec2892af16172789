"""Tests for parsing well-formed and malformed MIME messages. All messages and corruptions are synthetic."""

from email.message import EmailMessage
from email.policy import SMTP, default

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailcellar.functions import mime
from tests import brute_force


def multipart(*parts, ending=b"--b--\n"):
    header = b'Content-Type: multipart/mixed;\n boundary="b"\n\n'
    return header + b"".join(b"--b\n%s\n" % part for part in parts) + ending


def html_part(*headers, body=b"<p>x</p>"):
    return b"\n".join([b"Content-Type: text/html" + b"".join(headers), b"", body])


BODY_CASES = {
    "plain text is wrapped": (
        b"Subject: s\r\n\r\na < b\r\n",
        "<html><body>a &lt; b<br/></body></html>",
    ),
    "a leading blank line means no headers": (
        b"\nFrom: a\n",
        "<html><body>From: a<br/></body></html>",
    ),
    "headers alone": (b"Subject: s", "<html><body></body></html>"),
    "html wins over earlier text": (multipart(b"\ntext", html_part()), "<p>x</p>"),
    "an attachment is no body": (html_part(b"\nContent-Disposition: Attachment"), ""),
    "an enclosed message is not opened": (
        multipart(b"Content-Type: message/rfc822\n\n" + html_part()),
        "",
    ),
    "base64 without padding": (
        html_part(b"\nContent-Transfer-Encoding: BASE64", body=b"w6k"),
        "é",
    ),
    "base64 with a stray digit": (
        html_part(b"\nContent-Transfer-Encoding: base64", body=b"YWJjZ"),
        "abc",
    ),
    "latin-1": (
        html_part(
            b"; charset=ISO-8859-1\nContent-Transfer-Encoding: quoted-printable",
            body=b"=E9=\r\nt",
        ),
        "ét",
    ),
    "koi8-r": (html_part(b'; CHARSET="koi8-r"', body=b"\xc4\xc1"), "да"),
    "an unknown charset is utf-8": (
        html_part(b"; charset=x-none", body=b"\xc3\xa9\xff"),
        "é�",
    ),
    "a codec that is no charset": (html_part(b"; charset=hex", body=b"41"), "41"),
    "half a surrogate pair": (html_part(b"; charset=utf-7", body=b"+2AA-"), "�"),
    "without a closing boundary the part runs to the end": (
        multipart(html_part(), ending=b""),
        "<p>x</p>\n",
    ),
    "a boundary that never occurs": (multipart(ending=b"text"), ""),
    "a line that only starts like a boundary": (
        multipart(html_part(body=b"a\n--bb\nc")),
        "a\n--bb\nc",
    ),
    "empty": (b"", ""),
    "not mail": (b"\x00\x01 bytes: yes\n\ntext", ""),
}


@pytest.mark.parametrize("case", BODY_CASES)
def test_extracts_body_html(case):
    content, expected = BODY_CASES[case]
    assert mime.body_html(content) == expected


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        (b"", None),
        (b'; filename="a; \\"b\\".PDF"', 'a; "b".PDF'),
        (b";\r\n FILENAME=plain.txt", "plain.txt"),
        (b"; filename*=iso-8859-1'fr'%E9t%E9", "été"),
        (b"; filename*0*=utf-8''%C3%A9; filename*1=.txt", "é.txt"),
    ],
)
def test_parses_attachment_filenames(parameters, expected):
    ((_, filename, _, _),) = mime.attachments(
        b"Content-Disposition: attachment" + parameters + b"\n\n"
    )
    assert filename == expected


def test_reply_tags_come_from_top_level_headers_only():
    content = b"REFERENCES: <a>\r\n\t<b> junk <>\r\nX-In-Reply-To: <c>\r\nIn-Reply-To:<d>\r\n\r\nReferences: <e>"
    assert mime.reply_tags(content) == ["a", "b", "d"]


def test_multipart_nesting_has_no_depth_limit():
    content = b"".join(
        b"Content-Type: multipart/mixed; boundary=n%d\n\n--n%d\n" % (n, n)
        for n in range(2000)
    )
    assert mime.body_html(content + html_part()) == "<p>x</p>"


@settings(deadline=None)
@given(
    st.text(),
    st.none() | st.text(),
    st.lists(st.binary(), max_size=2),
    st.sampled_from([SMTP, default]),
    st.data(),
)
def test_parsing_matches_standard_library_for_well_formed_messages(
    text, html, payloads, policy, data
):
    encodings = st.sampled_from(["base64", "quoted-printable", "8bit"])
    message = EmailMessage(policy)
    message.set_content(text, cte=data.draw(encodings))
    if html is not None:
        message.add_alternative(html, subtype="html", cte=data.draw(encodings))
    for payload in payloads:
        message.add_attachment(payload, "application", "pdf", filename="résumé.pdf")
    content = message.as_bytes()

    assert mime.body_html(content) == brute_force.extract_body(content)
    metadata = [attachment[:3] for attachment in mime.attachments(content)]
    assert metadata == [
        ("application/pdf", "résumé.pdf", len(payload)) for payload in payloads
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from(sorted(BODY_CASES)),
    st.integers(0, 120),
    st.integers(0, 9),
    st.binary(),
    st.booleans(),
)
def test_parsing_corrupted_messages_never_raises(
    case, start, length, noise, is_attachment
):
    content = (
        b"Content-Disposition: attachment; filename*0*=utf-8''%C3; filename*1=x\n"
        * is_attachment
        + BODY_CASES[case][0]
    )
    corrupted = content[:start] + noise + content[start + length :]
    mime.body_html(corrupted).encode()
    mime.attachments(corrupted)
    mime.reply_tags(corrupted)


def test_header_with_unclosed_brackets_is_parsed_in_linear_time():
    # Synthetic adversarial header.
    assert mime.reply_tags(b"References: <> <a@b> " + b"<" * 2_000_000 + b"\n\n") == [
        "a@b"
    ]


@pytest.mark.parametrize(
    "codec", [b"punycode", b"unicode_escape", b"Raw-Unicode-Escape", b"idna", b"base64"]
)
def test_non_charset_codec_falls_back_to_utf8(codec):
    assert (
        mime.body_html(html_part(b"; charset=" + codec, body="café \\n".encode()))
        == "café \\n"
    )

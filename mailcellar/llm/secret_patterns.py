"""Regex rules for detecting the parts of a credential: identifiers, secrets and endpoints."""

from typing import NamedTuple

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A Java regex for one ``kind`` of credential part. Matches that fail the optional ``check`` regex are dropped.

    ``is_weak`` marks a rule prone to false positives, whose matches are reported only near a complementary part.
    """

    kind: str
    role: str
    pattern: str
    check: str | None = None
    is_weak: bool = True


def _assignment_pattern(key_pattern: str) -> str:
    return (
        rf"""(?i)(?<![a-z0-9])(?:{key_pattern})["']?\x20*+[:=]\x20*+["']?[^\s"',;&]++"""
    )


STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        check=r"""\A[^:=]++[:=]\x20*+["']?+.{6}""",
        is_weak=False,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}+", is_weak=False),
    Rule("hex", SECRET, r"[0-9a-f]{24,}+", is_weak=False),
)

_SERVICES = r"postgres(?:ql)?|mysql|mariadb|mssql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?|imaps?"

WEAK_RULES = (
    # A password that is short, contains unusual characters or is assigned to a less specific key name.
    Rule(
        "password",
        SECRET,
        _assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|secret|(?:access|account|auth|secret)_?key"
        ),
    ),
    # A long token of mixed-case letters and digits, typical of generated keys.
    Rule(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        check=r"\A(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])[^0-9]*+[0-9]",
    ),
    # The userinfo component of a URL (user:password@).
    Rule("userinfo", SECRET, r"//[^\s:/@]*+:[^\s/@]++@"),
    Rule(
        "user",
        IDENTIFIER,
        _assignment_pattern(
            "user|uid|login|(?:user|account)_?name|(?:user|account|client|app|key)[_ ]?id"
        ),
    ),
    Rule("session_access", IDENTIFIER, r"ASIA[A-Z0-9]{16,}+"),
    Rule(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint|data source"),
    ),
    # Database, service and API URLs, and URLs with an explicit port. Ordinary web links are not endpoints.
    Rule("service", ENDPOINT, rf"(?:{_SERVICES})://[\w.-]++(?::\d++)?+(?![:@])"),
    Rule(
        "api",
        ENDPOINT,
        r"https?://(?:api[.-][\w.-]++(?::\d++)?+|[\w.-]++:\d++)(?![^\s/@]*+@)",
    ),
    Rule(
        "url_host",
        ENDPOINT,
        r"(?<=@)(?<=//[^\s:/@]{0,64}:[^\s/@]{1,128}@)[\w.-]++(?::\d++)?+",
    ),
)

RULES = (*STRONG_RULES, *WEAK_RULES)

# Scope delimiters: a blank line, an INI section header, a code fence or a horizontal rule.
SCOPE_BREAK = r"\n[\t\r ]*+(?=\n|\[[^\]\n]++\][\t\r ]*+\n|```|---)"

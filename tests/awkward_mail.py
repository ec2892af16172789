"""Landing folder test data in which nearly every row is an edge case. The malformed records are synthetic."""

from datetime import timedelta

from tests.builders import (
    JANUARY,
    MAY,
    account,
    address,
    utc_datetime,
    blob,
    email,
    fetch_request,
    mailbox,
    message,
    search_request,
    stored_object,
    write_landing,
)

ONE_SECOND = timedelta(seconds=1)
APRIL = utc_datetime("2024-04-01")
LONGEST_ID = "L" * 250

ACCOUNTS = [
    account(1, max_objects_in_get=3),
    account(2, search_enabled=False, max_objects_in_get=0),
    account(3, search_enabled=None, max_objects_in_get=500),
    account(4),
    account(-5),
]

TEAM_ADDRESS = address("Team@Lists.example", "Team")
OPS_TEAM_ADDRESS = address("ops.team@lists.example", "Ops Team")
SPLIT_TEAM_ADDRESSES = [address("team@lists"), address("example")]
DOUBLE_AT_ADDRESS = address("a@b@C.example", "")
BILLING_ADDRESS = address(" Billing@Shop.example ", "Billing Support")

DUPLICATE_EMAIL = email(
    "a",
    record_no=1,
    subject="Invoice overdue",
    from_addrs=[BILLING_ADDRESS],
    to_addrs=[TEAM_ADDRESS] * 2,
    message_id=["m1", None, ""],
)

EMAILS = [
    DUPLICATE_EMAIL,
    DUPLICATE_EMAIL,
    email(
        "a",
        subject="changed",
        mailbox_ids={"own": True, "in": False},
        keywords={"$seen": True},
        landed_at=MAY,
    ),
    email(
        "A",
        blob_id="Ba",
        subject=None,
        mailbox_ids=None,
        message_id=["m1"],
        keywords={"$junk": True},
    ),
    email(
        "_b",
        subject="Refund: flight, hotel, Zebra, Été",
        cc_addrs=[None, *SPLIT_TEAM_ADDRESSES],
    ),
    email(
        "../up",
        subject="overdue",
        from_addrs=[DOUBLE_AT_ADDRESS, BILLING_ADDRESS],
        to_addrs=[address(None, "X")],
    ),
    email(
        "line\n",
        subject="overdue hotel",
        mailbox_ids={"../x": True, "": True, "own": None},
    ),
    email(
        LONGEST_ID,
        blob_id=LONGEST_ID,
        subject="overdue",
        mailbox_ids={"own": True, "deep": True, "loop1": True},
    ),
    email(
        LONGEST_ID + "L",
        blob_id="Ba",
        subject="overdue voucher",
        keywords={"$notjunk": True, "$junk": False},
    ),
    email(None, subject="no id"),
    email("", blob_id=None),
    email("late_key", blob_id=""),
    email(
        "late_key",
        None,
        landed_at=MAY,
        message_id=[None, "m9"],
        cc_addrs=[OPS_TEAM_ADDRESS],
    ),
    email("undated_first", None),
    email("undated_first", MAY, landed_at=MAY),
    email(
        "ancient",
        utc_datetime("1969-12-31 23:59:59"),
        to_addrs=[address("billing@shop.example", "Billing")],
    ),
    email(
        "epoch",
        utc_datetime("1970-01-01"),
        blob_id="b/../x",
        from_addrs=[TEAM_ADDRESS],
        to_addrs=[TEAM_ADDRESS, BILLING_ADDRESS],
    ),
    email(
        "in_overlap",
        JANUARY - ONE_SECOND,
        landed_at=APRIL,
        blob_id="Ba",
        mailbox_ids={},
    ),
    email("past_overlap", JANUARY - 2 * ONE_SECOND, landed_at=APRIL),
    email(
        "slow_blob",
        landed_at=JANUARY + timedelta(seconds=3600, microseconds=999_999),
        subject="Project update",
    ),
    email(
        "unread",
        MAY,
        landed_at=MAY - ONE_SECOND / 10**6,
        subject="invoice",
        mailbox_ids={"in": True, "in2": True},
    ),
    email(
        "june",
        utc_datetime("2024-06-01"),
        landed_at=MAY,
        subject="payment due contract",
        mailbox_ids={"own": True},
    ),
    email(
        "a",
        account_id=2,
        subject="invoice deadline",
        message_id=["m1"],
        from_addrs=[address("  ")],
    ),
    email("no_blob", account_id=2, blob_id="B_b"),
    email("a", account_id=3, subject="meeting"),
    email("a", account_id=-5, subject="overdue"),
    email(
        "stranger",
        account_id=9,
        subject="invoice",
        from_addrs=[BILLING_ADDRESS],
        to_addrs=[address("x@y.example")],
    ),
]

MESSAGE_WITH_ATTACHMENTS = b"\n".join(
    [
        b'Content-Type: multipart/mixed; boundary="b"\nreferences: <m0>\n <m1>\n',
        b"--b\nContent-Disposition: ATTACHMENT; filename*=utf-8''r%C3%A9sum%C3%A9.txt\n\ninvoice",
        b"--b\nContent-Type: message/rfc822\n\nContent-Type: text/html\n\ninvoice",
        b"--b\nContent-Type: text/plain; charset=iso-8859-1\nContent-Transfer-Encoding: quoted-printable\n",
        b"CAF=C9 <b> refund\nmeeting",
        b"--b\nContent-Type: Image/PNG\nContent-Disposition: attachment\nContent-Transfer-Encoding: base64\n\nAAEC/w",
        b"--b--\n",
    ]
)

BLOBS = [
    blob(
        "Ba", "<p>The payment, DUE; due payment is due. the the the invoice receipt</p>"
    ),
    blob(
        "Ba", "<p>The payment, DUE; due payment is due. the the the invoice receipt</p>"
    ),
    blob("B_b", MESSAGE_WITH_ATTACHMENTS),
    blob("B../up", b""),
    blob("Bline\n", b"\x00\xff not mail"),
    blob(
        LONGEST_ID,
        f"payment {'x' * 40} due {'y' * 39} {'é' * 20} İSTANBUL ΟΔΟΣ cafe\u0301 a_b refund 1 2 3 4 5 6",
    ),
    blob(
        "Blate_key",
        message("meeting budget project up", "In-Reply-To: <> <m0>"),
        landed_at=MAY + 3600 * ONE_SECOND,
    ),
    blob(
        "b/../x",
        message("project upgrade, project <i>update</i> invoices", "In-Reply-To: <m9>"),
    ),
    blob("Bslow_blob", "hello invoice payment", landed_at=APRIL),
    blob("Bunread", "hello the meeting", landed_at=MAY + 3600 * ONE_SECOND),
    blob("Bjune", "the refund refund"),
    blob("unclaimed"),
    blob("Ba", "hello the meeting", account_id=2),
    blob("Ba", b"\nno headers, invoice", account_id=3),
    blob("Ba", account_id=-5),
    blob("Bstranger", account_id=9),
]

MAILBOXES = [
    mailbox(
        "in",
        role="inbox",
        total_emails=1,
        my_rights={"mayDelete": False, "mayReadItems": True},
    ),
    mailbox("in", role="inbox", name=None, total_emails=40, landed_at=MAY),
    mailbox("in2", "in", role="inbox", name="a/b", landed_at=MAY),
    mailbox("own", "in2", landed_at=MAY + ONE_SECOND),
    mailbox("own", "in2", name="Listed earlier but numbered later"),
    mailbox("deep", "own"),
    mailbox("self", "self"),
    mailbox("loop1", "loop2"),
    mailbox("loop2", "loop1"),
    mailbox("under_loop", "loop1"),
    mailbox("orphan", "gone"),
    mailbox("../x", "orphan"),
    mailbox("", "IN"),
    mailbox("in", "own", account_id=2),
    mailbox("in", account_id=9),
]

OLD_EMAIL_JSON = {
    "id": "old",
    "blobId": "Bold",
    "mailboxIds": {"in": True, "x": False},
    "receivedAt": "2023-06-01T02:00:00+02:00",
}
NULL_AND_EXTRA_FIELDS = {
    "from": [{"email": "a@b.example"}, None],
    "messageId": [None, "é"],
    "size": 3,
}
INVALID_DATE = "2024-02-30T00:00:00Z"

STORED_OBJECTS = [
    stored_object("/emails/old/old.json", OLD_EMAIL_JSON | NULL_AND_EXTRA_FIELDS),
    stored_object(
        "/emails/zzz/copy.json", {**OLD_EMAIL_JSON, "subject": "a later copy"}
    ),
    stored_object(
        "/emails/_a/_a.json",
        {
            **OLD_EMAIL_JSON,
            "id": "a",
            "blobId": "Ba",
            "receivedAt": "2023-06-01t00:00:00.000z",
        },
    ),
    stored_object(
        "/emails/../...json",
        {
            **OLD_EMAIL_JSON,
            "id": "dots",
            "receivedAt": INVALID_DATE,
            "mailboxIds": {"y": True},
        },
    ),
    stored_object(
        f"/emails/n/{'n' * 300}.json",
        {**OLD_EMAIL_JSON, "id": "_b", "blobId": "nowhere", "receivedAt": "2024-01-01"},
    ),
    stored_object(
        "/emails/k/keyless.json", {"id": "k", "blobId": "", "subject": "kept"}
    ),
    stored_object("/emails/k/empty.json", {}),
    stored_object("/emails/u/cut.json", b'{"id":"u","blobId":"B"'),
    stored_object("/emails/u/blank.json", b""),
    stored_object(
        "/emails/u/twice.json", b'{"id":"u","blobId":"B"}{"id":"v","blobId":"B"}'
    ),
    stored_object("/emails/u/tail.json", b'{"id":"u","blobId":"B"}]'),
    stored_object("/emails/u/list.json", b'[{"id":"u","blobId":"B"}]'),
    stored_object("/emails/u/null.json", b"null"),
    stored_object("/emails/u/quotes.json", b"{'id':'u','blobId':'B'}"),
    stored_object("/emails/u/latin.json", b'{"id":"u","blobId":"B","subject":"\xe9"}'),
    stored_object("/emails/old/old.json.tmp", OLD_EMAIL_JSON),
    stored_object("/emails/.json", OLD_EMAIL_JSON),
    stored_object("/blobs/Bo/Bold", b"\xff\r\n"),
    stored_object("/blobs/xx/Bold", b"an older copy", modified_at=JANUARY - ONE_SECOND),
    stored_object("/blobs/Ba/Ba", b""),
    stored_object("/blobs/_x/_x", b"named by no email"),
    stored_object("/blobs/b:/b:c d%20*.gz", b"odd name"),
    stored_object("/blobs/a/b/c", b"too deep"),
    stored_object(
        "/mailboxes/in.json",
        {
            "id": "in",
            "name": " In ",
            "totalEmails": 2,
            "myRights": {"b": True, "a": True},
        },
    ),
    stored_object("/mailboxes/other.json", {"id": "elsewhere", "isSubscribed": False}),
    stored_object("/mailboxes/nameless.json", {"id": None}),
    stored_object(
        "/progress/email.json", {"last_processed_date": "2024-01-10T13:00:00+01:00"}
    ),
    stored_object(
        "/progress/email.json", {"last_processed_date": "yesterday"}, account_id=2
    ),
    stored_object(
        "/progress/email.json",
        {"last_processed_date": "1970-01-01T00:00:00Z"},
        account_id=3,
    ),
    stored_object("/blobs/Ba/Ba", b"of an account with a negative id", account_id=-5),
]

SEARCHES = f"""
invoice|  Invoice  invoice payment |+invoice -receipt|+?! invoice|!!!|-invoice|| |İSTANBUL οδος
"the the"|"the the"~1|"the the the"~2|"due payment"~2|"payment is due"~3|"payment {"z" * 40} due"
"project up"*|"up"*|"the pay"*|"the paymen"*|"zebra é"*|""|"open|"a"b|"a"~10
subject:invoice^2 hello^0.5 the^0|to_email:team@lists.example|cc_email:team@lists.example|id:A|bcc:a
sender:a|Subject:a|-nope:a|subject:|a^|a^1.|+-a|a\tb|AND|ANDY TO and|+AND|a:b:c
*|* -invoice|invoice AND payment|(refund OR receipt) AND NOT subject:overdue|subject:(invoice hotel)^2 +(the OR meeting)
subject:[h TO invoice}}|subject:{{hotel TO *]|subject: IN [Refund voucher]^3|[a TO b]|(a|a)|a AND|()
"""

SEARCH_REQUESTS = [
    *(
        search_request(text)
        for line in SEARCHES.strip().split("\n")
        for text in line.split("|")
    ),
    search_request("invoice", result_limit=1, result_fields=["blob_id"]),
    search_request("invoice", result_limit=2**31 - 1, result_fields=[]),
    search_request(
        "invoice the",
        asked_at=JANUARY,
        result_limit=3,
        result_fields=["subject", "id", "id"],
    ),
    search_request("invoice", result_limit=0, result_fields=["sender"]),
    search_request("invoice", result_fields=["id", None]),
    search_request("invoice", account_id=2),
    search_request("invoice", account_id=4),
    search_request("invoice", account_id=9),
    search_request("billing invoice", request_id=1000, asked_at=MAY),
]

FETCH_REQUESTS = [
    *(
        fetch_request("blob", blob_id)
        for blob_id in ("Ba", "Ba", "ba", "Bold", "_x", "", "../x", "b:c d%20*.gz")
    ),
    *(
        fetch_request("email", email_id)
        for email_id in ("june", "a", "a", "past_overlap", "", "stranger")
    ),
    *(fetch_request("mailbox", mailbox_id) for mailbox_id in ("in", "IN", "")),
    fetch_request("blob", "Ba", request_id=1),
    fetch_request("blob", "Ba", request_id=1000),
    fetch_request("blob", "Bold", account_id=2),
    fetch_request("thread", "a"),
]


def write(folder):
    return write_landing(
        folder,
        mail_accounts=ACCOUNTS,
        emails=EMAILS,
        blobs=BLOBS,
        mailboxes=MAILBOXES,
        stored_objects=STORED_OBJECTS,
        search_requests=SEARCH_REQUESTS,
        nested_requests=SEARCH_REQUESTS,
        fetch_requests=FETCH_REQUESTS,
    )

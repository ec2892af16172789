"""Fixed schemas for the landing tables. Email, blob and mailbox IDs are scoped to their account."""

ADDRESSES = "array<struct<name: string, email: string>>"
FLAGS = "map<string, boolean>"

ACCOUNT_KEY = ["account_id"]
EMAIL_KEY = ["account_id", "id"]
MAILBOX_KEY = ["account_id", "id"]
BLOB_KEY = ["account_id", "blob_id"]
OBJECT_KEY = ["account_id", "object_path"]

ACCOUNTS = """
    account_id bigint, name string, host string, auth_mode string, storage_scheme string, storage_root string,
    search_enabled boolean, max_objects_in_get int"""

EMAILS = f"""
    record_no bigint, account_id bigint, id string, blob_id string, mailbox_ids {FLAGS}, keywords {FLAGS},
    received_at timestamp, message_id array<string>, from_addrs {ADDRESSES}, to_addrs {ADDRESSES},
    cc_addrs {ADDRESSES}, subject string, landed_at timestamp"""

BLOBS = "account_id bigint, blob_id string, content binary, landed_at timestamp"

MAILBOXES = f"""
    record_no bigint, account_id bigint, id string, name string, parent_id string, role string, sort_order bigint,
    total_emails bigint, unread_emails bigint, total_threads bigint, unread_threads bigint, my_rights {FLAGS},
    is_subscribed boolean, landed_at timestamp"""

STORED_OBJECTS = (
    "account_id bigint, object_path string, content binary, modified_at timestamp"
)

SEARCH_REQUESTS = """
    request_id bigint, account_id bigint, query_text string, result_fields array<string>, result_limit int,
    asked_at timestamp"""

FETCH_REQUESTS = """
    fetch_id bigint, account_id bigint, kind string, object_id string, request_id bigint, asked_at timestamp"""

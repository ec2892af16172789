"""Detect server-side changes over time, which an archive with one version per record does not capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from mailcellar.functions.records import members
from mailcellar.operators.ranking import first_per_group, rank_rows
from mailcellar.operators.skew import lookup_join
from mailcellar.operators.versions import is_accepted
from mailcellar.schemas import EMAIL_KEY, MAILBOX_KEY
from mailcellar.sources.scratch import materialize

_POLL_KEY = ["account_id", "landed_at"]


def diff_mailbox_listings(listings: DataFrame) -> DataFrame:
    """Return one row per mailbox, poll and ``change`` since the previous poll: appeared, vanished, renamed or moved.

    ``old_value`` and ``new_value`` are parent ids for a move, and names otherwise. Polls are numbered per account and
    each is joined to the next, so no task has to hold a mailbox's full history.
    """
    polls = materialize(
        rank_rows(listings.select(*_POLL_KEY).distinct(), ["account_id"], ["landed_at"])
    )
    deduplicated = first_per_group(listings, [*_POLL_KEY, "id"], [desc("record_no")])
    snapshots = lookup_join(deduplicated, polls, _POLL_KEY).withColumn(
        "state", struct("name", "parent_id")
    )
    previous = snapshots.selectExpr(*MAILBOX_KEY, "rank + 1 AS rank", "state AS old")
    transitions = previous.join(
        snapshots.selectExpr(*MAILBOX_KEY, "rank", "state AS new"),
        [*MAILBOX_KEY, "rank"],
        "full",
    )

    def build_change(change_type: str, condition: str, field: str) -> Column:
        values = (
            col(f"{side}.{field}").alias(f"{side}_value") for side in ("old", "new")
        )
        return when(expr(condition), struct(lit(change_type).alias("change"), *values))

    in_both_polls = "old IS NOT NULL AND new IS NOT NULL"
    changes = array(
        build_change("appeared", "old IS NULL", "name"),
        build_change("vanished", "new IS NULL", "name"),
        build_change(
            "renamed", f"{in_both_polls} AND old.name IS DISTINCT FROM new.name", "name"
        ),
        build_change(
            "moved",
            f"{in_both_polls} AND old.parent_id IS DISTINCT FROM new.parent_id",
            "parent_id",
        ),
    )
    timestamped = lookup_join(
        transitions, polls.filter("rank > 1"), ["account_id", "rank"]
    )
    return timestamped.select(
        *MAILBOX_KEY, col("landed_at").alias("seen_at"), inline(array_compact(changes))
    )


def detect_archive_drift(emails: DataFrame) -> DataFrame:
    """Return one row per email and mailbox or keyword that was added or removed since the archived version."""
    state = struct(
        members("mailbox_ids").alias("mailbox"), members("keywords").alias("keyword")
    )
    versions = (
        emails.filter(is_accepted())
        .groupBy(*EMAIL_KEY)
        .agg(
            min_by(state, "record_no").alias("archived"),
            max_by(state, "record_no").alias("present"),
        )
    )
    diff_columns = {
        f"{kind}_{action}": array_except(f"{left}.{kind}", f"{right}.{kind}")
        for kind in ("mailbox", "keyword")
        for action, left, right in (
            ("added", "present", "archived"),
            ("removed", "archived", "present"),
        )
    }
    changed = versions.filter("archived <> present").withColumns(diff_columns)
    unpivoted = changed.unpivot(EMAIL_KEY, list(diff_columns), "change", "members")
    return unpivoted.select(*EMAIL_KEY, "change", explode("members").alias("member"))

"""Test threads, connected components, PageRank and deep folder trees against brute-force results."""

import random
import re
from collections import Counter, defaultdict

import pytest

from mailcellar.operators.components import connected_components
from mailcellar.operators.correspondents import build_traffic_edges
from mailcellar.operators.folders import folder_paths
from mailcellar.operators.threads import with_threads
from mailcellar.plans import insights
from mailcellar.plans.inputs import read_archived_mail
from tests import brute_force, builders
from tests.compare import assert_rows, rows

REPLY_HEADERS = ("in-reply-to", "references")


def components(edges):
    neighbours, result = defaultdict(set), []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        visited = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - visited
        ):
            visited = visited | frontier
        unvisited -= visited
        result.append(visited)
    return result


def expected_threads(mail):
    edges = []
    for key, record in mail.emails.items():
        message = brute_force.parse_message(
            mail.blobs.get((key[0], record["blob_id"]), b"")
        )
        headers = [
            str(value)
            for name, value in (message or {}).items()
            if name.lower() in REPLY_HEADERS
        ]
        message_ids = [
            *(record["message_id"] or []),
            *(
                message_id
                for header in headers
                for message_id in re.findall("<([^>]*)>", header)
            ),
        ]
        edges += [
            (key, key),
            *(
                (key, (key[0], "tag", message_id))
                for message_id in message_ids
                if message_id
            ),
        ]
    for component in components(edges):
        received_times = {
            key: mail.emails[key]["received_at"]
            for key in component
            if key in mail.emails
        }
        sorted_keys = sorted(
            received_times,
            key=lambda key: (
                received_times[key] is None,
                received_times[key] or 0,
                key,
            ),
        )
        yield from (
            (*key, min(received_times)[1], len(received_times), position)
            for position, key in enumerate(sorted_keys, start=1)
        )


def test_threads(spark, data_dir, mail):
    assert_rows(insights.email_threads(spark, data_dir), expected_threads(mail))


def test_threads_of_accounts_too_large_for_one_task(spark, awkward_dir):
    threads_df = with_threads(*read_archived_mail(spark, awkward_dir), max_task_rows=2)
    assert_rows(threads_df, expected_threads(brute_force.InMemoryMail(awkward_dir)))


@pytest.mark.parametrize("max_task_edges", [40, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, max_task_edges):
    rng = random.Random(7)
    edges = [
        *((1, f"{n:04}", f"{n + 1:04}") for n in range(400)),
        *((1, "hub", f"spoke {n}") for n in range(300)),
        *((2, str(rng.randrange(500)), str(rng.randrange(500))) for _ in range(300)),
        (3, "hub", "hub"),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "account_id bigint, a string, b string"),
        max_task_edges,
    )

    nodes_by_component = defaultdict(list)
    for account_id, node, component in rows(labels_df):
        nodes_by_component[account_id, component].append((account_id, node))
    expected = components(
        ((account_id, a), (account_id, b)) for account_id, a, b in edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def expected_page_ranks(mail):
    weights = Counter(
        (sender, recipient)
        for record in mail.emails.values()
        for sender in brute_force.normalize_addresses(record["from_addrs"])
        for recipient in brute_force.normalize_addresses(
            record["to_addrs"], record["cc_addrs"]
        )
        - {sender}
    )
    sent_counts, received_counts = (
        Counter(edge[endpoint] for edge in weights.elements()) for endpoint in (0, 1)
    )
    nodes = {*sent_counts, *received_counts}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for address, score in scores.items() if not sent_counts[address]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (sender, recipient), weight in weights.items():
            contributions[recipient] += scores[sender] * weight / sent_counts[sender]
        scores = {
            address: 0.15 / len(nodes) + 0.85 * contributions[address]
            for address in nodes
        }
    return [
        (address, sent_counts[address], received_counts[address], score)
        for address, score in scores.items()
    ]


def test_page_rank(spark, data_dir, mail):
    assert_rows(insights.correspondent_rank(spark, data_dir), expected_page_ranks(mail))


def test_page_rank_is_exact_without_sender_recipient_cross_join(spark, tmp_path):
    def make_addresses(*bounds):
        return [builders.address(f"{number}@mail.example") for number in range(*bounds)]

    emails = [
        builders.email(
            "crowd", from_addrs=make_addresses(60), to_addrs=make_addresses(40, 120)
        ),
        builders.email(
            "circle", from_addrs=make_addresses(50, 70), cc_addrs=make_addresses(50, 70)
        ),
        builders.email(
            "circle",
            account_id=2,
            from_addrs=make_addresses(10),
            to_addrs=make_addresses(110, 130),
        ),
        builders.email(
            "usual", from_addrs=make_addresses(45, 46), to_addrs=make_addresses(50)
        ),
    ]
    landing_dir = builders.write_landing(tmp_path, emails=emails)

    assert build_traffic_edges(read_archived_mail(spark, landing_dir)[0]).count() < 400
    assert_rows(
        insights.correspondent_rank(spark, landing_dir),
        expected_page_ranks(brute_force.InMemoryMail(landing_dir)),
    )


def test_folder_paths_with_deep_nesting_and_long_cycles(spark):
    chain = [(1, f"d{n}", f"d{n - 1}" if n else None, str(n)) for n in range(150)]
    cycle = [(2, f"l{n}", f"l{(n + 1) % 37}", "x") for n in range(37)]
    cycle_descendants = [
        (2, f"b{n}", f"b{n - 1}" if n else "l5", "x") for n in range(20)
    ]
    folders_df = spark.createDataFrame(
        chain + cycle + cycle_descendants, ["account_id", "id", "parent_id", "name"]
    )
    assert_rows(
        folder_paths(folders_df),
        [
            *(
                (1, f"d{n}", "ok", "d0", n, "/".join(map(str, range(n + 1))))
                for n in range(150)
            ),
            *(
                (2, folder_id, "cycle", None, None, None)
                for _, folder_id, *_ in cycle + cycle_descendants
            ),
        ],
    )

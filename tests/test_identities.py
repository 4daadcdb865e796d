"""Tests for identity resolution across account renames."""

import random
from itertools import pairwise

from tests.comparing import assert_same_rows
from tests.rows import AS_OF, MAIN, SUGGEST, ago, audit_log_entry, license_row


def identity_link_entry(email, previous_name, log_time=None):
    return audit_log_entry(email, log_time, SUGGEST, f"p/subject/{previous_name}")


def test_identity_clusters_resolve_long_chains_and_star_graphs(site):
    chain = random.Random(0).sample([f"c{n:03d}" for n in range(200)], 200)
    leaves = [f"s{n:03d}" for n in range(300)]
    service_account = "bot@a.serviceaccount.example"
    entries = [identity_link_entry(*pair) for pair in pairwise(chain)] + [
        identity_link_entry(" Zed", leaf) for leaf in leaves
    ]
    entries += [
        identity_link_entry("alone", service_account),
        identity_link_entry(service_account, chain[0]),
        identity_link_entry("self", "SELF"),
    ]
    expected = [(name, "c000", 200) for name in chain]
    expected += [(name, "s000", 301) for name in [*leaves, "zed"]]
    expected += [("alone", "alone", 1), ("self", "self", 1)]
    assert_same_rows(site.add(log_entries=entries).query("identity_clusters"), expected)


def test_seat_is_protected_by_queries_under_newer_alias(site):
    site.add(
        log_entries=[
            identity_link_entry("second", "first"),
            identity_link_entry("third", "second"),
            audit_log_entry("third", AS_OF),
            audit_log_entry("second", ago(days=1)),
            identity_link_entry("idle-too", "idle"),
        ],
        user_licenses=[
            license_row(user) for user in ("First", " first", "second", "idle")
        ],
    )
    assert site.rows("alias_protected_seats") == [(MAIN, "first", "third", AS_OF)]

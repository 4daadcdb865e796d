"""Randomly generated test tables with frequent ties, boundary values and nulls."""

import random
from datetime import date, timedelta

from tests import rows
from tests.rows import AS_OF, CUTOFF, GUESTS, LABS, MAIN, TICK

_PARENTS = [MAIN, MAIN, LABS, GUESTS]
_ENGINES = ["desk", "desk", "desk", "wiki", "", None]
_STATES = ["ASSIGNED", "ASSIGNED", "ASSIGNED", "UNASSIGNED", "assigned", "BLOCKED", ""]
_CONFIGS = [
    None,
    "",
    "c/",
    "c/gold",
    "c/odd",
    "c/ TEAM\t",
    "team",
    "c/crew_PACK-3x",
    "c/été_2b",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from the seed."""
    rng = _RandomDataGenerator(seed)
    choice = rng.choice
    request_kinds = ["status", "last_activity", "revoke"]
    return {
        "log_entries": rng.redelivered(_log(rng)),
        "log_export_lines": [_random_export_line(rng) for _ in range(80)],
        "user_licenses": [
            rows.license_row("", parent=choice(_PARENTS)) | rng.record()
            for _ in range(90)
        ],
        "license_pages": _random_pages(rng),
        "license_updates": rng.redelivered([_random_update(rng) for _ in range(150)]),
        "usage_metrics": [_random_metric(rng) for _ in range(700)],
        "user_requests": [
            rows.request(choice(request_kinds), rng.or_null(rng.name()), rng.flag())
            for _ in range(120)
        ],
        "trail_entries": rng.redelivered(
            [_random_trail_record(rng) for _ in range(150)]
        ),
        "subscriptions": [
            rows.subscription(MAIN, choice(["", "down"]), ""),
            rows.subscription(LABS, "down", "locked"),
        ],
        "license_configs": [
            {"license_config": config, "subscription_tier": tier}
            for config, tier in [
                ("c/gold", "GOLD"),
                ("", "GOLD"),
                ("c/odd", "team"),
                ("c/", None),
            ]
        ],
        "product_names": [
            {"lookup_key": "GOLD", "key_kind": "tier", "display_name": 'Gold, "plus"'},
            {"lookup_key": "team", "key_kind": "sku", "display_name": "Team"},
        ],
    }


class _RandomDataGenerator(random.Random):
    def name(self) -> str:
        email = f"{self.choice(['desk', *[f'u{self.randrange(40)}'] * 2])}@corp.example"
        edge_cases = [
            email.upper(),
            f" {email}",
            f"{email}\xa0",
            "",
            " ",
            "ÉVA@corp.example",
        ]
        service_accounts = [
            "bot@a.serviceaccount.example",
            "BOT@A.SERVICEACCOUNT.EXAMPLE",
        ]
        return self.choice([email] * 20 + edge_cases + service_accounts)

    def time(self):
        days = self.choice([0, 0, 1, 1, 7, 14, 45, 45, 52, 90, 91, self.randrange(120)])
        seconds = self.choice([0, 0, 0, 1, -1, 30, -30, 1800, -1800, 3 * 3600, -9000])
        micros = self.choice([0, 0, 0, 1, -1, 999, -999, 1000, 500, -1500])
        return AS_OF - timedelta(days) + timedelta(seconds=seconds) + micros * TICK

    def or_null(self, value):
        return None if self.random() < 0.12 else value

    def flag(self) -> bool | None:
        return self.choice([True, False, False, None])

    def record(self) -> dict:
        login_time = self.or_null(self.time())
        create_time = self.or_null(self.time())
        return rows.record(
            self.name(),
            login_time,
            self.choice(_STATES),
            create_time,
            self.choice(_CONFIGS),
        )

    def redelivered(self, entries: list[dict]) -> list[dict]:
        with_duplicates = entries + self.choices(entries, k=len(entries) // 4)
        return self.sample(with_duplicates, len(with_duplicates))


def _log(rng: _RandomDataGenerator) -> list[dict]:
    entries = []
    for entry_id in rng.sample(range(10_000), 600):
        log_time = rng.or_null(rng.time())
        common_fields = {
            "insert_id": f"id{entry_id}",
            "receive_time": rng.choice([log_time or CUTOFF, rng.time()]),
            "engine_id": rng.choice(_ENGINES),
            "severity": rng.choice(["INFO", "ERROR", "error", None]),
        }
        if rng.random() < 0.4:
            text = rng.choice(
                ["", " ", "a", "B", 'x,"y"\r\nz\\', "日本語 🙂", 7, True, None, ["a"]]
            )
            entries.append(rows.prompt(text, log_time, **common_fields))
        else:
            subject = rng.choice(
                [None] * 12 + ["p/subject/", "p/x", f"p/subject/{rng.name()}"]
            )
            method = rng.choice([rows.SEARCH, rows.ASSIST] * 4 + [rows.SUGGEST, None])
            entries.append(
                rows.audit_log_entry(
                    rng.or_null(rng.name()), log_time, method, subject, **common_fields
                )
            )
    return entries


def _random_export_line(rng: _RandomDataGenerator) -> dict:
    # Some lines are intentionally malformed.
    if rng.random() < 0.2:
        return rows.export_line(
            rng.choice(["", "[]", "null", "7", '{"insert_id":', "{} x", "{}"])
        )
    timestamps = ["2024-01-30T23:59:59.9Z", "2024-02-01T01:00:00+05:30"] * 4
    timestamps += [None, "", "2024-02-30T00:00:00Z", "2024-01-30T10:00:00"]
    return rows.export_line(
        insert_id=rng.or_null(f"id{rng.randrange(100)}"),
        log_time=rng.choice(timestamps),
        receive_time=rng.choice(timestamps),
    )


def _random_pages(rng: _RandomDataGenerator) -> list[dict]:
    def make_record() -> dict | None:
        null_overrides = [{}] * 8 + [
            {"user_principal": None},
            {"license_assignment_state": None},
        ]
        return rng.or_null(rng.record() | rng.choice(null_overrides))

    def make_page() -> dict:
        records = rng.or_null([make_record() for _ in range(rng.randrange(8))])
        return rows.page(rng.choice(_PARENTS), records, rng.choice([None, ""]))

    pages = [make_page() for _ in range(30)]
    return [*pages, rows.page(LABS, None, "broke off")]


def _random_update(rng: _RandomDataGenerator) -> dict:
    state = rng.or_null(rng.choice([*_STATES, "UNASSIGNED"]))
    principal = rng.or_null(rng.name())
    config = rng.choice(_CONFIGS[:3])
    return rows.update(
        principal, rng.time(), state, config, rng.flag(), rng.choice(_PARENTS)
    )


def _random_metric(rng: _RandomDataGenerator) -> dict:
    day = date(2024, 2, 3) - timedelta(rng.randrange(100))
    invalid_dates = [
        None,
        "",
        "2024-1-5",
        "2024-02-30",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T0",
    ]
    return rows.metric(
        rng.choice([day] * 60 + invalid_dates),
        rng.or_null(rng.choice([0, 1, 2, 3] * 6 + [-4, 500])),
        rng.choice(_ENGINES),
        rng.choice(["mail", "Mail", None]),
        daily_active_user_count=rng.or_null(rng.randrange(4)),
        answer_count=rng.choice([None, 1]),
        seats_purchased=rng.or_null(rng.choice([0, 5, 6])),
        seats_claimed=rng.or_null(rng.randrange(3, 8)),
    )


def _random_trail_record(rng: _RandomDataGenerator) -> dict:
    return rows.trail_record(
        rng.time(),
        rng.choice(["license_revocation"] * 5 + ["run_summary", "other"]),
        rng.or_null(f"run-{rng.randrange(25)}"),
        user_email=rng.or_null(rng.name()),
        dry_run=rng.flag(),
        revoked=rng.flag(),
        error_text=rng.choice([None, "", "locked", "busy"]),
        total_revoked=rng.or_null(rng.randrange(2)),
        total_failed=rng.or_null(rng.randrange(2)),
    )

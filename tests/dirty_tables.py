"""Synthetic raw tables sampled from small value pools so that edge cases occur often."""

import random
from datetime import datetime, timedelta

from funnelmart import rules

# In the test session's time zone, the first timestamp is in a DST gap and the second is ambiguous.
_ANCHOR_TIMES = (
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
)
_OLD_TIMESTAMP = datetime(2022, 12, 31)
_WINDOW_DAYS = (0, 0, 1, 8, 14, 15, 30, -30, -181, -181)
_TIME_OFFSETS = (0, 0, 0, 1, -1)

_NAMES = (
    *(
        "Acme",
        "Acme",
        "ACME",
        " acme ",
        "Acne",
        "Émile Café",
        "émile cafe",
        "Жук 🙂",
        "Жук",
        "Ab",
    ),
    *("Ourfirm", "ourfirm", "Ourfirm Generic 2", "Latest Inc", "", None),
)
_TIERS = (*rules.TIER_LABELS, "gold", None)
_STAGES = (
    *rules.CHOSEN_STAGES,
    *rules.CLOSED_STAGES,
    *(
        "Discovery Call",
        "Interviewing",
        rules.PAYING_STAGE,
        "paying customer",
        "",
        None,
    ),
)
_LOCATIONS = (
    *rules.REGION_LABELS.values(),
    "1.Rest of US",
    rules.UNLABELED_LOCATION,
    None,
)
_RATES = (0.0, 40.0, 55.5, 80.25, -3.0, float("nan"), float("inf"), None)
_REASONS = ("Price", " price ", "Time zone", "Ärger", "", None)
_EXPLANATIONS = ("Too dear", "TOO DEAR", "高い", "", None)
_CHANGED_FIELDS = (
    *[(rules.MATCH_TABLE, rules.MATCH_STATUS_COLUMN)] * 6,
    (rules.MATCH_TABLE, "jobMatchStatusName"),
    (rules.MATCH_TABLE, rules.LEGACY_PACKET_STATUS_COLUMN),
    (rules.PACKET_TABLE, rules.LEGACY_PACKET_STATUS_COLUMN),
    (rules.LEGACY_PACKET_TABLE, rules.LEGACY_PACKET_STATUS_COLUMN),
    (rules.PACKET_TABLE, rules.PACKET_STATUS_COLUMN),
    (rules.JOB_TABLE, rules.PACKET_STATUS_COLUMN),
    (rules.JOB_TABLE, rules.RATE_LIMIT_COLUMN),
)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table. IDs are unique or non-null only where declared so."""
    rng = random.Random(seed)
    choice = rng.choice

    def nullable(value, non_null_prob=0.9):
        return value if rng.random() < non_null_prob else None

    def random_timestamp():
        offset = timedelta(
            days=choice(_WINDOW_DAYS), microseconds=choice(_TIME_OFFSETS)
        )
        return nullable(choice(_ANCHOR_TIMES) + offset, 0.93)

    def random_job_id():
        return rng.randint(1, 16)

    def random_developer_id():
        return nullable(rng.randint(1, 9))

    def random_deleted_flag():
        return choice((0, 0, 0, 0, 0, 0, 1, None))

    def random_opportunity_id():
        return f"O{rng.randint(1, 220)}"

    def random_link(row_id):
        edge_cases = (
            None,
            "",
            "n/a",
            f"https://m2.example/{row_id}",
            "9" * 20,
            f"٣/-00{row_id}?tab=3",
        )
        return (
            choice(edge_cases)
            if rng.random() < 0.25
            else f"https://match.example/{row_id}"
        )

    def random_change_record():
        table, column = choice(_CHANGED_FIELDS)
        is_match = column.startswith("jobMatch")
        statuses = (
            rules.INTERVIEW_STATUSES
            if is_match
            else ("2", "5", "Sent", "Accepted By Client")
        )
        return {
            "table_id": rng.randint(1, 125 if is_match else 26),
            "job_id": nullable(random_job_id()),
            "changed_table": table,
            "changed_column": column,
            "old_value": choice((None, "1", "Draft", "62", "")),
            "new_value": choice((*statuses, "1", " 61", None)),
            "time_changed": random_timestamp(),
        }

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 6) + rows[:1] * 5
        return rng.sample(all_rows, len(all_rows))

    return {
        "job_changes": with_duplicates([random_change_record() for _ in range(900)]),
        "job_matches": [
            {
                "id": row_id,
                "job_id": random_job_id(),
                "developer_id": random_developer_id(),
                "source": choice(("self-serve", "Self-Serve", "auto", "manual", None)),
                "confidence": choice(
                    (0.0, 1.0, 0.5, 1.5, float("nan"), None, rng.random())
                ),
                "created_ts": random_timestamp(),
                "is_deleted": random_deleted_flag(),
            }
            for row_id in range(1, 121)
        ]
        + [
            {
                "id": 200,
                "job_id": 1,
                "developer_id": 20,
                "created_ts": _OLD_TIMESTAMP,
                "is_deleted": 1,
            }
        ],
        "jobs": [
            {
                "id": row_id,
                "company": choice(("Acme", choice(_NAMES))),
                "customer_category": choice(_TIERS),
                "created_date": random_timestamp(),
                "job_value": choice((None, None, None, 0.0, 12.5)),
                "max_acceptable_rate": choice(_RATES),
                "vertical_eng_leader_id": nullable(rng.randint(1, 5), 0.5),
                "opportunity_owner_id": nullable(rng.randint(1, 5)),
                "talent_ops_id": nullable(rng.randint(1, 5)),
                "is_deleted": random_deleted_flag(),
            }
            for row_id in range(1, 15)
        ]
        + [
            {"id": 90 + i, "company": name}
            for i, name in enumerate(("Acmé", "émile caf", "Ж"))
        ],
        "legacy_packets": [
            {"id": row_id, "is_deleted": random_deleted_flag()}
            for row_id in range(1, 22)
        ],
        "interactive_packets": [
            {
                "id": row_id,
                "job_id": nullable(random_job_id()),
                "status_id": nullable(rng.randint(1, 6)),
                "created_date": random_timestamp(),
            }
            for row_id in range(1, 32)
        ],
        "packet_developers": with_duplicates(
            [
                {
                    "packet_id": rng.randint(4, 34),
                    "packet_kind": choice(
                        ("legacy", "interactive", "interactive", "other")
                    ),
                    "developer_id": random_developer_id(),
                    "customer_feedback": choice((1, 1, 0, -1, None)),
                    "customer_feedback_last_updated": random_timestamp(),
                }
                for _ in range(220)
            ]
        ),
        "interview_requests": [
            {
                "id": row_id,
                "job_id": nullable(random_job_id()),
                "developer_id": random_developer_id(),
                "created_date": random_timestamp(),
                "is_deleted": random_deleted_flag(),
            }
            for row_id in range(1, 131)
        ],
        "staff_users": [
            {"id": row_id, "full_name": name}
            for row_id, name in enumerate(
                ("Ada Lund", "Ada Lund", "Zoë Park", None), start=1
            )
        ],
        "accounts": [
            {
                "id": f"A{row_id}",
                "name": (
                    choice(("Acme", choice(_NAMES)))
                    if row_id < 9
                    else _NAMES[row_id - 9]
                ),
                "customer_category__c": choice(_TIERS),
                "region__c": choice((*rules.REGION_LABELS, "", None)),
            }
            for row_id in range(1, 9 + len(_NAMES))
        ],
        "opportunities": with_duplicates(
            [
                {
                    "id": random_opportunity_id(),
                    "accountid": nullable(f"A{rng.randint(0, choice((4, 24)))}"),
                    "name": choice(
                        ("Backend", "Backend", "Tester", "Data", "For OURFIRM", None)
                    ),
                    "name__c": nullable("Sam Okoro"),
                    "leadsource": choice(
                        ("Existing Customer", "existing customer", "Event", None)
                    ),
                    "stagename": choice(_STAGES),
                    "lost_stage__c": choice(("Interviewing", "", None)),
                    "createddate": random_timestamp(),
                    "closedate": random_timestamp(),
                    "project_start_date__c": nullable(random_timestamp(), 0.5),
                    "date_lost__c": nullable(random_timestamp(), 0.7),
                    "customer_bill_rate__c": choice(_RATES),
                    "cost_per_hour__c": choice(_RATES),
                    "matching_system_job_link__c": random_link(random_job_id()),
                    "matching_system_developer_link__c": random_link(rng.randint(1, 9)),
                    "workspace_match_id__c": choice(
                        ("17", " -4 ", "12.5", "1e2", "x", "", None)
                    ),
                    "vertical_eng_leader__c": choice(("1", "003", "77", None)),
                    "opp_lost_reason__c": choice(_REASONS),
                    "opp_lost_reason_elaboration__c": choice(_EXPLANATIONS),
                    "aborted_reason__c": choice(_REASONS),
                    "aborted_reason_elaboration__c": choice(
                        ('a "b",\n\tc\\', "🙂", "￮", None)
                    ),
                    "isdeleted": choice((False,) * 8 + (True, None)),
                }
                for _ in range(330)
            ]
        ),
        "opportunity_history": with_duplicates(
            [
                {
                    "opportunityid": random_opportunity_id(),
                    "stagename": choice(_STAGES),
                    "createddate": random_timestamp(),
                }
                for _ in range(1000)
            ]
        ),
        "opportunity_geo": with_duplicates(
            [
                {
                    "opportunityid": random_opportunity_id(),
                    "location": choice(_LOCATIONS),
                    "location_ori": choice(_LOCATIONS),
                }
                for _ in range(260)
            ]
        ),
        "events": with_duplicates(
            [
                {
                    "user_id": nullable(rng.randint(1, 40)),
                    "ts": random_timestamp(),
                    "event_type": choice(("signup", "purchase", "error", "view", None)),
                }
                for _ in range(300)
            ]
        ),
    }

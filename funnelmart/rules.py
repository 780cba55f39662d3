"""Business constants, scoring rules and run settings."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

# Table and column names used in the matching system's change log.
MATCH_TABLE = "ms2_job_match"
PACKET_TABLE = "ms2_interactive_packet"
LEGACY_PACKET_TABLE = "ms2_job_packet"
JOB_TABLE = "ms2_job"
MATCH_STATUS_COLUMN = "jobMatchStatusId"
PACKET_STATUS_COLUMN = "statusId"
LEGACY_PACKET_STATUS_COLUMN = "packetStatusName"
RATE_LIMIT_COLUMN = "maxAcceptableRate"

# Match and packet statuses. The change log stores codes in some rows and names in others.
INITIAL_STATUS_CODE = "1"
INITIAL_STATUS_NAME = "Draft"
INTERVIEW_STATUSES = (
    "61",
    "62",
    "64",
    "65",
    "66",
    "67",
    "68",
    "71",
    "Hard Interview Rejection",
    "Soft Interview Rejection",
    "Trial Failed",
)
REJECTION_TYPES = {
    "64": "soft",
    "65": "hard",
    "Hard Interview Rejection": "hard",
    "Soft Interview Rejection": "soft",
}
PACKET_SENT_STATUSES = (2, 3, 4, 5)
LEGACY_PACKET_SENT_STATUSES = ("Sent", "Accepted By Client")
THUMBS_UP = 1

# Match source and funnel channel labels, which identify how a developer reached the client.
SELF_SERVE_SOURCE = "self-serve"
SELF_SERVE_CHANNEL = "1.self-serve"
PACKET_CHANNEL = "2.new_packet"
LEGACY_PACKET_CHANNEL = "3.old_packet"

# CRM stages. A later stage implies the earlier ones; "Choosen" is the CRM's legacy spelling.
PAYING_STAGE = "Paying Customer"
COMPLETED_STAGE = "Project Successfully Completed"
LOST_STAGE = "Lost"
ABORTED_STAGE = "Project Aborted"
TRIAL_STAGES = ("2 Week Trial Start", PAYING_STAGE)
SIGNED_STAGES = ("Engagement Agreement Signed", *TRIAL_STAGES)
CHOSEN_STAGES = ("Resource Chosen", "Resource Choosen", *SIGNED_STAGES)
WON_STAGES = (PAYING_STAGE, COMPLETED_STAGE)
FAILED_STAGES = (LOST_STAGE, ABORTED_STAGE)
CLOSED_STAGES = (*WON_STAGES, *FAILED_STAGES)

# Reporting labels for the CRM's lead sources, tiers and regions. Prefixes set the sort order.
LEAD_SOURCE_LABELS = {"Existing Customer": "existing"}
TIER_LABELS = {
    "Platinum": "1.Platinum",
    "Gold": "2.Gold",
    "Silver": "3.Silver",
    "Bronze": "4.Bronze",
}
UNKNOWN_TIER = "5.Unknown"
REGION_LABELS = {
    "Bay Area": "1.Bay Area",
    "Rest of US": "2.Rest of US",
    (
        "Other top 30 per capita GDP Country. "
        "(Western Europe, Singapore, Australia, NZ, Japan, Canada etc.)"
    ): "3.Top 30 GDP",
    "Other country with lower per capita GDP": "4.Others",
}
UNKNOWN_REGION = "5.Error"
UNLABELED_LOCATION = "5.unlabeled"

# Time window lengths, in whole 24-hour periods.
INTERVIEW_WINDOW_DAYS = 7
CHOSEN_WINDOW_DAYS = 14
LOOKBACK_DAYS = 180


@dataclass(frozen=True)
class MaturityRule:
    """The minimum number of active engagements for an account to count as established.

    Empty ``tiers`` or ``locations`` match anything. ``engagements=None`` leaves maturity unknown.
    """

    engagements: int | None
    tiers: tuple[str, ...] = ()
    locations: tuple[str, ...] = ()


# The first matching rule applies. "1.Rest of US" and "5.unknown" look like typos, but
# published figures depend on them; CORRECTED_MATURITY_RULES is the same list with both fixed.
MATURITY_RULES = (
    MaturityRule(3, tiers=("1.Platinum",), locations=("1.Bay Area", "2.Rest of US")),
    MaturityRule(2, tiers=("2.Gold", "3.Silver"), locations=("1.Bay Area",)),
    MaturityRule(2, tiers=("2.Gold",), locations=("1.Rest of US",)),
    MaturityRule(None, locations=(UNLABELED_LOCATION,)),
    MaturityRule(None, tiers=("5.unknown",)),
    MaturityRule(1),
)
CORRECTED_MATURITY_RULES = (
    MaturityRule(3, tiers=("1.Platinum",), locations=("1.Bay Area", "2.Rest of US")),
    MaturityRule(2, tiers=("2.Gold", "3.Silver"), locations=("1.Bay Area",)),
    MaturityRule(2, tiers=("2.Gold",), locations=("2.Rest of US",)),
    MaturityRule(None, locations=(UNLABELED_LOCATION,)),
    MaturityRule(None, tiers=(UNKNOWN_TIER,)),
    MaturityRule(1),
)


class GridCell(NamedTuple):
    """Opportunity value scores by account maturity."""

    established: float
    not_established: float


# Value scores by location and account tier.
VALUE_GRID = {
    ("1.Bay Area", "1.Platinum"): GridCell(11.7, 56.6),
    ("1.Bay Area", "2.Gold"): GridCell(11.7, 22.2),
    ("1.Bay Area", "3.Silver"): GridCell(9.1, 14.7),
    ("1.Bay Area", "4.Bronze"): GridCell(5.85, 11.5),
    ("2.Rest of US", "1.Platinum"): GridCell(11.7, 29.2),
    ("2.Rest of US", "2.Gold"): GridCell(11.7, 23.4),
    ("2.Rest of US", "3.Silver"): GridCell(6.5, 13.0),
    ("2.Rest of US", "4.Bronze"): GridCell(3.9, 7.4),
    ("3.Top 30 GDP", "1.Platinum"): GridCell(5.9, 5.8),
    ("3.Top 30 GDP", "2.Gold"): GridCell(5.9, 4.7),
    ("3.Top 30 GDP", "3.Silver"): GridCell(3.3, 2.6),
    ("3.Top 30 GDP", "4.Bronze"): GridCell(2.0, 1.5),
    ("4.Others", "1.Platinum"): GridCell(2.0, 1.9),
    ("4.Others", "2.Gold"): GridCell(2.0, 1.6),
    ("4.Others", "3.Silver"): GridCell(1.1, 0.9),
    ("4.Others", "4.Bronze"): GridCell(0.7, 0.5),
}


AS_OF_ENV_VAR = "FUNNELMART_AS_OF"


def run_time() -> datetime:
    """Return the scheduler's ``FUNNELMART_AS_OF`` override if set, or the current UTC time."""
    override = os.environ.get(AS_OF_ENV_VAR)
    return (
        datetime.fromisoformat(override)
        if override
        else datetime.now(UTC).replace(tzinfo=None)
    )


@dataclass(frozen=True)
class Settings:
    """The parameters of a run.

    Attributes:
        as_of: The run time in UTC, used as the end time for open engagements and in audit columns.
            By default it is read once, at construction, and stays fixed for the whole run.
        house_name: The operating company's own name; its jobs and accounts are not client work.
        actor: The writer recorded in the audit columns.
        maturity_rules: Thresholds for an established account, in order of precedence.
        value_grid: Value scores by (location, account tier).
    """

    as_of: datetime = field(default_factory=run_time)
    house_name: str = "Ourfirm"
    actor: str = "etl"
    maturity_rules: tuple[MaturityRule, ...] = MATURITY_RULES
    value_grid: Mapping[tuple[str, str], GridCell] = field(
        default_factory=VALUE_GRID.copy
    )

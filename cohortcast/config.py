"""Campaign and region settings.

One pipeline serves every region; what differs between regions is data, held
in a frozen ``RegionRule``. What differs between deployments (organisation,
inbox channel, opt-out signal, reminder name prefix) is a ``CampaignSettings``
that callers must supply.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CampaignSettings:
    """Source-system codes that identify this campaign's documents and signals."""

    org: str                      # organisation code of the sender in the mailbox
    inbox_channel: str            # output channel of the electronic mailbox
    opt_out_signal: str           # web signal id that opts a member out of the campaign
    reminder_prefix: str          # document-name prefix of the campaign's reminders
    lookback_months: int = 18     # how far back a read makes a member an active reader
    regime: str = "B"             # insurance regime the campaign covers
    # Excluded coverage-code group, compared as text: codes >= floor and
    # outside [excluded_low, excluded_high] pass.
    coverage_floor: str = "000"
    excluded_low: str = "750"
    excluded_high: str = "755"
    # Affiliation statuses: 'T' may start on the first day of next month, the
    # others must start before it. 'O' (closed) never passes.
    transfer_status: str = "T"
    open_statuses: tuple[str, ...] = ("A", "B", "C", "L")


@dataclass(frozen=True)
class RegionRule:
    """How one region picks its eligible members.

    ``missing_coverage_passes``: a member with no coverage code is eligible
    (Brussels) or not (Wallonia).
    ``collapse_per_column``: one row per member is built column by column from
    the first non-null values (Brussels) instead of keeping one whole row
    (Wallonia).
    ``province_before_dedup``: the province test runs on member rows before one
    row per member is chosen (Wallonia) or on the chosen row (Brussels).
    """

    name: str
    provinces: tuple[int, ...]
    population_folder: str
    missing_coverage_passes: bool
    collapse_per_column: bool
    province_before_dedup: bool


BRUSSELS = RegionRule(
    name="Brussels",
    provinces=(10,),
    population_folder="bru",
    missing_coverage_passes=True,
    collapse_per_column=True,
    province_before_dedup=False,
)

WALLONIA = RegionRule(
    name="Wallonie",
    provinces=(4, 5, 6, 7, 12),
    population_folder="wal",
    missing_coverage_passes=False,
    collapse_per_column=False,
    province_before_dedup=True,
)

REGIONS: tuple[RegionRule, ...] = (BRUSSELS, WALLONIA)

# Channel labels used in list names and outputs.
EBOX = "eBox"
PAPER = "Paper"
CHANNELS: tuple[str, ...] = (EBOX, PAPER)


@dataclass(frozen=True)
class RunSpec:
    """Everything a monthly run depends on besides the tables."""

    settings: CampaignSettings
    regions: tuple[RegionRule, ...] = field(default=REGIONS)
    unread_scope: str = "all"     # 'all': every unread id is re-sent on paper; 'base': only the region's base

    def __post_init__(self):
        if self.unread_scope not in ("all", "base"):
            raise ValueError(f"unread_scope must be 'all' or 'base', not {self.unread_scope!r}")

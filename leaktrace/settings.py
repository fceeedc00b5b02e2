"""Alert thresholds, feed codes and default run dates. Every job takes these as arguments."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from leaktrace.days import RunDays


@dataclass(frozen=True)
class AppThresholds:
    """Thresholds for flagging an app. Shares are percentages of a day's case orders; growth is a fraction."""

    sellers: int = 100
    share: Decimal = Decimal(20)
    growth_floor: Decimal = Decimal(15)
    growth: Decimal = Decimal("0.2")


@dataclass(frozen=True)
class FlowThresholds:
    """Daily count thresholds for an IP address. It is reported if it reaches any one of them."""

    orders: int = 5000
    owners: int = 800
    mismatch: int = 100
    new_owners: int = 50


@dataclass(frozen=True)
class Channel:
    """Event codes that identify an IP address fetching an order ID through a web page."""

    event_type: str = "order_id"
    dest_type: str = "IP"
    src_channel: str = "WEB_A"
    ext_type: str = "WEB_A_URL"


APP_THRESHOLDS = AppThresholds()
FLOW_THRESHOLDS = FlowThresholds()
WEB_CHANNEL = Channel()

# The marketplace's own app reads most orders, so it is never reported as a suspect.
INTERNAL_APP = "900000001"

# Reader types in the event log: an IP address or an app.
READER_KINDS = ("IP", "APPKEY")

# Placeholder values logged when the reader's address is unknown.
PLACEHOLDER_ADDRESSES = ("", "unknown")

# Reads before this hour count as nighttime reads.
NIGHT_END_HOUR = 6

# Default run dates and product; each job can override them.
RUN_DAYS = RunDays.of("20141027")
LATEST_SNAPSHOT = "20141031"
LOCATION_DAY = "20141226"
LATEST_LOCATION_DAY = "20141231"
LOCATION_PRODUCT = "lbs"

# Inclusive cutoffs for the initial load of each incremental table; later days are merged one at a time.
EVENTS_INITIAL_LOAD_CUTOFF = "20141028"
CALLS_INITIAL_LOAD_CUTOFF = "20141022"
LOCATIONS_INITIAL_LOAD_CUTOFF = "20141228"

# Inclusive training data cutoffs for the IP address models, the app ranker and the smoothed prior.
SOURCE_TRAINING_CUTOFF = "20141024"
VERDICT_TRAINING_CUTOFF = "20141029"
PRIOR_TRAINING_CUTOFF = "20141018"

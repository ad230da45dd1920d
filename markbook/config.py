"""Build parameters shared by every model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Long-format price variables of the vendor feed that the daily pivot uses,
# in the order of the output columns.
PRICE_VARIABLES = {
    "open_price": "pre-market_open",
    "high_price": "all-day_high",
    "low_price": "all-day_low",
    "close_price": "post-market_close",
}
VOLUME_VARIABLE = "nasdaq_volume"

# Every variable the vendor is known to send: the four prices, the same four
# with the suffix _adjusted, and the volume.
KNOWN_VARIABLES = (
    "pre-market_open",
    "all-day_high",
    "all-day_low",
    "post-market_close",
    "pre-market_open_adjusted",
    "all-day_high_adjusted",
    "all-day_low_adjusted",
    "post-market_close_adjusted",
    "nasdaq_volume",
)

# Header of a trade file, in order.
TRADE_FIELDS = (
    "trade_id",
    "version",
    "status",
    "book",
    "trader",
    "instrument",
    "side",
    "quantity",
    "price",
    "currency",
    "trade_date",
    "booked_at",
)

TRADE_STATUSES = ("NEW", "AMEND", "CANCEL")
TRADE_SIDES = ("BUY", "SELL")
BOOK_CURRENCIES = ("USD", "EUR", "GBP")
POSITION_ACTIONS = ("BUY", "SELL", "HOLD", "MIXED")


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of one build.

    start_date: first day the models look at; prices before it are ignored.
    report_currencies: currencies (quoted per one USD) that reports convert to.
    lookback_days: how far back an incremental run re-reads market data.
    restatement_check_days: how far back restatements are measured.
    fx_lead_days: FX rows kept before start_date so the first day has a rate.
    fx_gap_limit: trading days a report currency may run on an older rate
        before the gap is reported.
    """

    start_date: dt.date = dt.date(2023, 1, 2)
    report_currencies: tuple[str, ...] = ("EUR", "GBP")
    lookback_days: int = 30
    restatement_check_days: int = 90
    fx_lead_days: int = 10
    price_jump_limit: float = 0.4
    fx_gap_limit: int = 2
    share_tolerance: float = 0.001
    finance_treasury_tolerance: float = 0.02
    treasury_trades_tolerance: float = 0.01
    shuffle_partitions: int | None = None
    extra: dict = field(default_factory=dict)

    @property
    def fx_start(self) -> dt.date:
        return self.start_date - dt.timedelta(days=self.fx_lead_days)

"""Parameters of the preparation and modelling jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

START = "START"
VIEW = "VIEW"
ADD_TO_CART = "ADD_TO_CART"
PURCHASE = "PURCHASE"
DROP = "DROP"

# Raw event words (after lower-casing, no trimming) and the funnel state each
# maps to, in tie-break order: on equal timestamps a view sorts before a cart
# add, which sorts before a purchase.
EVENT_STATES = (
    ("view", VIEW),
    ("addtocart", ADD_TO_CART),
    ("transaction", PURCHASE),
)

# Names of the journey table's columns as written by the journeys job, in order.
JOURNEY_COLUMNS = (
    "visitorid",
    "session_id",
    "session_start_ts",
    "session_end_ts",
    "from_state",
    "to_state",
    "from_ts",
    "to_ts",
    "delta_seconds",
    "from_categoryid",
    "to_categoryid",
    "from_itemid",
    "to_itemid",
    "is_repeat",
    "dominant_session_categoryid",
    "event_count_in_session",
    "has_purchase_in_session",
)

SEGMENTATIONS = ("new_repeat", "category", "purchase_rate", "single_vs_multiple")
OUTCOMES = (PURCHASE, DROP)


@dataclass(frozen=True)
class FunnelConfig:
    """Tunable parameters; the defaults reproduce the documented behaviour.

    gap_minutes       inactivity gap that closes a session (a gap equal to it stays)
    min_events        sessions with fewer events are dropped
    absorbing         absorbing states of the global and segment chains
    property_key      property name (lower-cased) that carries an item's category
    top_categories    number of dominant categories that get their own segment
    min_category_sessions  minimum sessions for a category segment
    rate_cuts         right-closed purchase-rate bucket edges (low, medium, high)
    top_items         length of each item ranking
    min_item_sessions items need this many sessions to be modelled
    chunk_seconds     upper bound of the time slice used to split a visitor's
                      events over tasks; the effective slice is never longer
                      than the gap, so a slice never holds two sessions' starts
    whole_visitor_events  visitors with more events than this are split into time
                      slices; the events of others stay together
    """

    gap_minutes: float = 30
    min_events: int = 2
    absorbing: tuple = (PURCHASE, DROP)
    property_key: str = "categoryid"
    top_categories: int = 5
    min_category_sessions: int = 0
    rate_cuts: tuple = (0.2, 0.5)
    top_items: int = 10
    min_item_sessions: int = 50
    chunk_seconds: int = 300
    whole_visitor_events: int = 100_000

    def with_(self, **kw) -> "FunnelConfig":
        return replace(self, **kw)

    @property
    def gap_micros(self) -> int:
        return int(round(self.gap_minutes * 60_000_000))

    @property
    def chunk_micros(self) -> int:
        if self.gap_micros <= 0:
            raise ValueError("gap_minutes must be positive")
        return max(1, min(int(self.chunk_seconds * 1_000_000), self.gap_micros))

"""Moments in time that do not depend on the time zone of the driver."""

from __future__ import annotations

import datetime as dt


def as_utc(moment: dt.datetime) -> dt.datetime:
    """The moment with its zone; one without a zone is UTC."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)

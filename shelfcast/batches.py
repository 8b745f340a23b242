"""Batch definitions: the historical batch and each subsequent half month ("biweek")."""

from __future__ import annotations

import json
import re
from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from shelfcast.config import FIRST_BIWEEK_END_DAY, FIRST_LIVE_DAY
from shelfcast.errors import InvalidPayloadError

PAYLOAD_FIELDS = ("date", "year", "biweek_num", "biweek_start", "biweek_end")


@dataclass(frozen=True)
class History:
    """The batch covering all data before ``FIRST_LIVE_DAY``."""

    label = "historical"
    folder = "historical"


HISTORY = History()


@dataclass(frozen=True, order=True)
class Biweek:
    """A half-month period, numbered from 1 (1-15 January) to 24 (16-31 December)."""

    year: int
    number: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 24:
            raise ValueError(f"a year has biweeks 1 to 24, not {self.number}")

    @classmethod
    def containing(cls, day: date) -> Biweek:
        return cls(day.year, 2 * day.month - (day.day <= FIRST_BIWEEK_END_DAY))

    @classmethod
    def from_payload(cls, payload: Mapping | str) -> Biweek:
        """Validate a queued job's payload (a mapping or JSON string) and return its live biweek."""
        try:
            fields = json.loads(payload) if isinstance(payload, str) else payload
        except ValueError as error:
            raise InvalidPayloadError(f"the payload is not JSON: {error}") from error
        if not isinstance(fields, Mapping):
            raise InvalidPayloadError("the payload is not an object")
        missing = [name for name in PAYLOAD_FIELDS if fields.get(name) in (None, "")]
        if missing:
            raise InvalidPayloadError(f"the payload lacks {', '.join(missing)}")
        try:
            biweek = cls(int(str(fields["year"])), int(str(fields["biweek_num"])))
            day, start, end = (
                _parse_date(fields[n]) for n in ("date", "biweek_start", "biweek_end")
            )
            is_consistent = (start, end) == (
                biweek.start,
                biweek.end,
            ) and start <= day <= end
        except ValueError as error:
            raise InvalidPayloadError(f"the payload is malformed: {error}") from error
        if not is_consistent:
            raise InvalidPayloadError(
                f"the payload's dates are not those of {biweek.label}"
            )
        if start < FIRST_LIVE_DAY:
            raise InvalidPayloadError(f"{biweek.label} belongs to the history")
        return biweek

    @property
    def start(self) -> date:
        start_day = 1 if self.number % 2 else FIRST_BIWEEK_END_DAY + 1
        return date(self.year, (self.number + 1) // 2, start_day)

    @property
    def end(self) -> date:
        days_in_month = monthrange(self.year, self.start.month)[1]
        return self.start.replace(
            day=FIRST_BIWEEK_END_DAY if self.number % 2 else days_in_month
        )

    @property
    def label(self) -> str:
        return f"{self.year}-BW-{self.number}"

    @property
    def folder(self) -> str:
        return f"biweekly/{self.year}/BW-{self.number}"

    def payload(self, trigger_day: date | None = None) -> dict[str, str]:
        """Build the job payload as if the upload for ``trigger_day`` had completed the biweek."""
        values = (trigger_day or self.end, self.year, self.number, self.start, self.end)
        return dict(zip(PAYLOAD_FIELDS, map(str, values)))


Batch = History | Biweek


def _parse_date(value: object) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"{value!r} is not written YYYY-MM-DD")
    return date.fromisoformat(str(value))

"""Generate a small synthetic test warehouse with far more data quality issues than a real one."""

import random
from datetime import date, datetime, timedelta

from deskpulse.policy import AS_OF
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE
from tests.support.tables import (
    agent,
    case,
    to_csv_text,
    delivery,
    make_inbox_file,
    shift,
    threshold,
)

BLANKS = (None, "")
EDGE_CASE_SITES = (*BLANKS, " S1", "s1", 'S,"4"', "S\r\n5", "#6\\", "～", "\U0001f3e2")
EDGE_CASE_TIMES = (
    *BLANKS,
    "2025-03-09 02:30:00",
    "2025-3-4 6:7:8",
    "3/4/2025\t 6:07",
    "2025-03-04T06:07:08",
    " 2025-03-04",
    "2025-03-04\n",
    "02/30/2025 06:07",
    "2025-03-04 24:00:00",
    "2025-03-04 23:59:60",
    "03/04/25 06:07",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 01:02:03",
    "1970-01-01",
    "9999-12-31 23:59:59",
    "2025-03-24",
    "2025-03-31 03:30:00",
    "soon",
)
EDGE_CASE_NUMBERS = (
    *BLANKS,
    "0",
    "-40",
    "412.9",
    "1e3",
    ".5",
    " 12\t",
    "+7",
    "nan",
    "1e400",
    "12d",
    "1,200",
    "٣",
)
EXTREME_NUMBERS = (
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "9007199254740993",
)
EDGE_CASE_MANIFESTS = (
    *BLANKS,
    " ",
    "{}",
    "[1]",
    "null",
    '{"expected_case_rows": 3',
    '{"expected_case_rows": "30"}',
    '{"expected_case_rows": 30.0}',
    '{"expected_case_rows": 3e1}',
    '{"expected_case_rows": true}',
    '{"expected_case_rows": -5}',
    '{"expected_case_rows": 9223372036854775807}',
    '{"expected_case_rows": 9223372036854775808}',
    '{"Expected_Case_Rows": 500}',
    '{"expected_case_rows": 500} trailing',
    "{'expected_case_rows': 500}",
    '{"notes": {"expected_case_rows": 500}}',
)

_DAYS = 24
_FEEDS = ("north", "south", "west")
_AGENTS = tuple(f"A{number}" for number in range(1, 8))
_ISSUES = (
    "payment",
    "account",
    "refund",
    "delivery_delay",
    "voucher",
    "voucher",
    "voucher",
    "voucher",
)


class _MessyDataGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate: float = 0.08):
        """Return a random edge case with probability ``edge_case_rate``, otherwise a typical value."""
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def day(self) -> date:
        return AS_OF.date() - timedelta(days=self.randint(1, _DAYS))

    def time_text(self, timestamp: datetime) -> str | None:
        formats = (
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%d %H:%M:%S",
            "%m/%d/%Y %H:%M",
            "%d-%m-%Y %H:%M",
            "%Y-%m-%d",
        )
        return self.mostly(
            [timestamp.strftime(fmt) for fmt in formats], EDGE_CASE_TIMES
        )

    def number_text(self, median: float) -> str | None:
        text = self.mostly(
            [str(int(median * self.lognormvariate(0, 0.7)))], EDGE_CASE_NUMBERS
        )
        return self.mostly([text], EXTREME_NUMBERS, 0.002)

    def site(self) -> str | None:
        return self.mostly(("S1", "S1", "S1", "S2", "S3", None), EDGE_CASE_SITES)

    def priority(self) -> str | None:
        return self.mostly(("P1", "P2", "P2", "P3", "P3"), (*BLANKS, "p1", "P4"))

    def case_id(self) -> str | None:
        return self.mostly([f"C{self.randint(1, 2100)}"], (*BLANKS, "C1"), 0.03)

    def case(self, case_id: str | None) -> dict:
        created_at = datetime.combine(self.day(), datetime.min.time()) + timedelta(
            minutes=self.randrange(0, 1440, 20)
        )
        resolved_at = created_at + timedelta(hours=self.choice((-2, 1, 3, 24, 25, 200)))
        days_ago = max(
            (AS_OF.date() - created_at.date()).days - self.choice((0, 1, 1, 1, 2, 5)), 0
        )
        return case(
            case_id,
            delivery_id=self.mostly(
                [3 * days_ago + feed for feed in (1, 2, 3)], (998, 999), 0.02
            ),
            customer_id=self.mostly(["U0", f"U{self.randint(1, 300)}"], BLANKS),
            site_code=self.site(),
            channel=self.mostly(
                ("chat", "phone", "email", "callback"), (*BLANKS, "Chat")
            ),
            issue_type=self.mostly(
                _ISSUES, (*BLANKS, "unknown", 'see "notes",\nbelow ' * 50)
            ),
            priority=self.priority(),
            created_at=self.time_text(created_at),
            first_response_seconds=self.number_text(200),
            handle_seconds=self.number_text(600),
            resolved_at=self.time_text(resolved_at),
            sla_target_seconds=self.mostly(("3600", "86400"), EDGE_CASE_NUMBERS),
            sla_breached=self.mostly(
                "000000001",
                (*EDGE_CASE_NUMBERS, "1.0", "100", EXTREME_NUMBERS[0]),
                0.02,
            ),
            agent_id=self.mostly(_AGENTS, (*BLANKS, "A999", "A1 ", "gone"), 0.15),
        )

    def repeat(self, row: dict) -> dict:
        """Duplicate a case: unchanged, with one column regenerated, or with ``created_at`` truncated to the date."""
        column = self.choice(
            [*CASE_FILE.columns[1:], "delivery_id", "delivery_id", "delivery_id"]
        )
        date_only_override = {"created_at": (row["created_at"] or "")[:10]}
        return row | self.choice(
            ({}, {column: self.case(None)[column]}, date_only_override)
        )

    def agent(self) -> dict:
        return agent(
            self.mostly(_AGENTS, (*BLANKS, "A999"), 0.2),
            team=self.mostly(
                ("care", "care", "care", "billing"), (*BLANKS, "unknown"), 0.15
            ),
            shift=self.mostly(("early",), (*BLANKS, "late")),
            manager=self.mostly(("M1",), (*BLANKS, "M, 2")),
            tenure_months=self.mostly(
                ("5", "6", "17", "18", "40"), EDGE_CASE_NUMBERS, 0.2
            ),
        )

    def shift(self) -> dict:
        return shift(
            self.mostly(_AGENTS, (*BLANKS, "A999", "gone")),
            self.mostly((0, 20, 425, 480, 1320, 1439), (None, -1, 1440, 2**31 - 1)),
            self.mostly((1, 20, 455, 480, 1440), (None, 0, -5, 1441, 2**31 - 1)),
            work_date=self.mostly([self.day()], [AS_OF.date()], 0.15),
            site_code=self.site(),
        )

    def header(self, columns: tuple[str, ...]) -> list | None:
        edge_cases = (
            None,
            [],
            [*columns, "extra", "extra", "", None],
            columns[:-1],
            columns[1:],
            [columns[0].upper()],
        )
        return self.mostly((list(columns), list(reversed(columns))), edge_cases)

    def delivery(self, feed: str, days_ago: int) -> dict:
        run_at = AS_OF - timedelta(days=days_ago)
        # 18 seconds is 0.005 hours, the boundary when rounding to two decimal places.
        edge_case_times = (
            None,
            *[
                run_at - timedelta(hours=30, seconds=offset)
                for offset in (18, 19, 54, -200_000)
            ],
        )
        return delivery(
            run_at,
            feed=feed,
            cases_modified_at=self.mostly(
                [run_at - timedelta(seconds=18 * self.randint(0, 99))], edge_case_times
            ),
            roster_modified_at=self.mostly(
                [run_at - timedelta(hours=2)], edge_case_times
            ),
            cases_header=self.header(CASE_FILE.columns),
            roster_header=self.header(ROSTER_FILE.columns),
            manifest=self.mostly(
                [f'{{"expected_case_rows": {self.randint(10, 35)}}}'],
                EDGE_CASE_MANIFESTS,
                0.4,
            ),
        )

    def threshold(self) -> dict:
        warn_pct, bad_pct = (
            self.mostly((5.0, 8.0, 12.5, 20.0, 33.33), (None, float("nan")), 0.2)
            for _ in range(2)
        )
        start = self.mostly([self.day()], (None, date.min))
        end = self.mostly((self.day(), None), [date.max])
        return threshold(
            start,
            end,
            warn_pct,
            bad_pct,
            site_code=self.site(),
            priority=self.priority(),
        )

    def control_total(self) -> dict:
        metrics = ("created_cases", "breached_cases", "opening_queue")
        dimensions = {
            "feed": self.choice(_FEEDS),
            "site_code": self.site(),
            "report_date": self.day(),
        }
        return dimensions | {
            metric: self.mostly((0, 1, 1, 2, 12), [None], 0.2) for metric in metrics
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "case_id": self.case_id(),
            "reviewed_on": self.day(),
            "issue_type": self.mostly(_ISSUES, (*BLANKS, "unknown")),
            "priority": self.priority(),
            "sla_breached": self.mostly((0, 0, 0, 1), (None, 2)),
        }

    def file(self, kind: str, rows: list[dict], columns: tuple[str, ...]) -> dict:
        header = self.mostly(
            [columns],
            (columns[1:], columns[::-1], (*columns, "extra", columns[2])),
            0.4,
        )
        trailing_text = self.choice(
            (
                "",
                "\r\n\r\n",
                "A2,short",
                "A3" + ",surplus" * 20,
                'A4,"never closed\r\nA5,x',
            )
        )
        return make_inbox_file(
            kind,
            to_csv_text(rows, header) + trailing_text,
            hours_old=self.choice((1, 25, 49)),
        )


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, including their IDs, keyed by table name."""
    rng = _MessyDataGenerator(seed)
    cases = [
        rng.case(rng.mostly([f"C{number}"], (*BLANKS, "C1"), 0.03))
        for number in range(1, 2001)
    ]
    cases += [rng.repeat(row) for row in rng.choices(cases, k=400)]
    rng.shuffle(cases)
    updates = [
        rng.case(rng.case_id())
        | {"update_id": update_id, "pulled_at": datetime(2025, 3, 30, rng.randrange(3))}
        for update_id in range(1, 501)
    ]
    reviews = [rng.review(review_id) for review_id in range(1, 401)]
    mondays = [date(2025, 3, day) for day in (10, 17, 24, 31)]
    files = [
        *[
            rng.file("cases", rng.choices(cases, k=30), CASE_FILE.columns)
            for _ in range(10)
        ],
        *[
            rng.file("agents", [rng.agent() for _ in range(3)], ROSTER_FILE.columns)
            for _ in range(5)
        ],
        *[
            make_inbox_file("cases", content)
            for content in ("", to_csv_text([], CASE_FILE.columns), "\n" + "case_id")
        ],
    ]
    history = [rng.agent() | {"export_date": rng.choice(mondays)} for _ in range(40)]

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [row | {id_column: row_id} for row_id, row in enumerate(rows, start=1)]

    return {
        "cases_raw": assign_ids("row_id", cases),
        "case_updates": updates + rng.choices(updates, k=60),
        "agents_raw": assign_ids("row_id", [rng.agent() for _ in range(16)]),
        "roster_history": assign_ids(
            "row_id", [*history, agent("gone", team="", export_date=mondays[1])]
        ),
        "sla_thresholds": 2 * [rng.threshold() for _ in range(10)]
        + [rng.threshold() for _ in range(40)],
        "deliveries": assign_ids(
            "delivery_id",
            [
                rng.delivery(feed, days_ago)
                for days_ago in range(_DAYS + 3)
                for feed in _FEEDS
            ],
        ),
        "inbox_files": assign_ids("file_id", files),
        "control_totals": assign_ids(
            "total_id", [rng.control_total() for _ in range(250)]
        ),
        "open_tickets": [
            {
                "snapshot_date": rng.choice(mondays),
                "site_code": rng.site(),
                "case_id": rng.case_id(),
            }
            for _ in range(400)
        ],
        "qa_reviews": reviews + rng.choices(reviews, k=40),
        "agent_schedule": assign_ids("schedule_id", [rng.shift() for _ in range(300)]),
    }

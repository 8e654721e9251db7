"""Generate a small synthetic dataset with as many edge cases as the table constraints allow.

Low-cardinality values make ties common: kickoffs, update timestamps and scores collide, matches move between leagues,
aliases form chains and cycles, and nullable fields are often null.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.building import write_tables
from touchline.sources.sheets import BYTE_ORDER_MARK, COUNT_COLUMNS, SHEET_FIELDS
from touchline.sources.tables import SCHEMAS

TEAMS = [
    "Ash",
    "ash",
    "Ash ",
    "Birch & <Co>",
    'Cedar, "Old"',
    "Ünïon",
    "Ｗide",
    "𝔸stral",
    "Elm's",
    "Fir",
    "Oak",
    "",
]
COMPETITIONS = ["E0", "E1", "OPEN", "OPEN", "Cup/1 +%"]
STATUSES = [
    *["FINISHED"] * 9,
    "IN_PLAY",
    "IN_PLAY",
    "PAUSED",
    "POSTPONED",
    "CANCELLED",
    "AWARDED",
]
RAW_DATE_STRINGS = [
    "1/8/22",
    "15/08/2022",
    "29/08/22",
    "1/8/2021",
    "31/07/69",
    "31/02/2020",
    "TBC",
    "2022-08-01",
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>Down</html>",
    '{"message": "No", "errorCode": 429}',
    '{"errors": ["No"]}',
    "{}",
]


class EdgeCaseTables:
    """Seeded test data generator with one method per input table, each returning that table's rows."""

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        """Write all tables to a directory."""
        return write_tables(data_dir, {name: getattr(self, name)() for name in SCHEMAS})

    def _pick(self, *options):
        return self.draw.choice(options)

    def _maybe(self, value):
        return None if self.draw.random() < 0.05 else value

    def _fields(self, **fields) -> dict | None:
        return self._maybe({name: self._maybe(value) for name, value in fields.items()})

    def _goals(self) -> int:
        return self._pick(0, 0, 0, 1, 1, 2, 10)

    def _moment(self) -> datetime:
        offset = timedelta(
            hours=self._pick(0, 1, 2, 3, 5, 8, 30, 50),
            microseconds=self._pick(0, 0, 0, 1, 999_999),
        )
        return datetime(2023, 2, 9) + offset

    def _kickoff(self, season: int) -> str:
        offset = timedelta(
            days=14 * self._pick(0, 1, 2, 3, 9, 10, 13, 14, 26),
            seconds=self._pick(0, 0, 1, 3599),
        )
        return f"{datetime(season, 8, 1) + offset:%Y-%m-%dT%H:%M:%SZ}"

    def _with_repeats(self, rows: list) -> list:
        return self.draw.sample(
            [*rows, *rows[:5], *rows[:2]], len(rows) + len(rows[:5]) + len(rows[:2])
        )

    def _record(self, match_id: int) -> dict:
        season = self._pick(1999, 2020, 2021, 2021, 2022, 2022, 2022)
        full_time = self._fields(home=self._goals(), away=self._goals())
        return {
            "match_id": match_id,
            "competition": self._pick(*COMPETITIONS),
            "season": season,
            "utc_date": self._kickoff(season),
            "status": self._pick(
                *STATUSES, *["SCHEDULED"] * (5 if season == 2022 else 0)
            ),
            "matchday": (
                None if season == 1999 else self._maybe(self._pick(1, 2, 3, 4, 19, 99))
            ),
            "home_team": self._fields(short_name=self._pick(*TEAMS)),
            "away_team": self._fields(short_name=self._pick(*TEAMS)),
            "score": self._fields(
                winner=self._pick("HOME_TEAM", "AWAY_TEAM", "DRAW"), full_time=full_time
            ),
            "last_updated": self._moment(),
        }

    def _body(self, response: dict) -> str | None:
        text = json.dumps(
            response, indent=self._pick(None, 1), ensure_ascii=self._pick(True, False)
        )
        return self._pick(
            *[text] * 6,
            text[: self.draw.randrange(len(text))],
            self._pick(*INVALID_RESPONSE_BODIES),
        )

    def _sheet_row(self) -> dict:
        cells = {name: self._goals() for name in COUNT_COLUMNS} | {
            "home_shots": 10,
            "away_shots": 10,
        }
        cells |= {
            "division": self._pick("E0", "E1", "E10", "OPEN"),
            "match_date": self._pick(*RAW_DATE_STRINGS),
            "match_time": self._pick("15:00", "9:00"),
            "home_team": self._pick(*TEAMS, "Ashh"),
            "away_team": self._pick(*TEAMS),
            "ftr": self._pick("H", "D", None, None),
            "htr": "D",
            "referee": self._pick("A Ref", "A REF ", " Éa", " ", None),
        }
        return self._fields(**cells) or {}

    def league_matches(self) -> list[dict]:
        return [self._record(match_id) for match_id in range(-20, 700)]

    def match_updates(self) -> list[dict]:
        updates = [
            {
                **self._record(self.draw.randrange(670, 710)),
                "update_id": update_id,
                "received_at": self._moment(),
            }
            for update_id in range(-5, 150)
        ]
        return self._with_repeats(updates)

    def match_payloads(self) -> list[dict]:
        def make_match() -> dict | None:
            return self._fields(
                id=self.draw.randrange(8),
                utcDate=self._pick(self._kickoff(2022), self._kickoff(2022), "TBC"),
                status=self._pick(*STATUSES),
                matchday=1,
                homeTeam=self._fields(shortName=self._pick(*TEAMS)),
                awayTeam=self._fields(shortName=self._pick(*TEAMS), crest="none"),
                score=self._fields(
                    winner="DRAW", fullTime=self._fields(home=self._goals(), away=0)
                ),
            )

        return [
            {
                "payload_id": payload_id,
                "competition": self._pick(*COMPETITIONS),
                "season": self._pick(2021, 2022),
                "status_filter": self._pick("FINISHED", "FINISHED", "SCHEDULED"),
                "fetched_at": self._moment(),
                "body": self._body(
                    {"matches": [make_match() for _ in range(self.draw.randrange(9))]}
                ),
            }
            for payload_id in range(-2, 50)
        ]

    def fixture_payloads(self) -> list[dict]:
        def make_fixture() -> dict | None:
            venue = self._fields(name=self._pick(*TEAMS), city="Two\nlines")
            return self._fields(
                fixture=self._fields(
                    id=1,
                    date=self._kickoff(2010),
                    venue=venue,
                    status=self._fields(elapsed=90),
                ),
                league=self._fields(season=2010),
                teams=self._fields(home=self._fields(name=self._pick(*TEAMS))),
                goals=self._fields(home=self._goals(), away=self._goals()),
            )

        def make_body() -> str | None:
            fixtures = [make_fixture() for _ in range(self.draw.randrange(4))]
            return self._body(
                {
                    "errors": [],
                    "results": self._pick(len(fixtures), 2, None),
                    "response": fixtures,
                }
            )

        return [
            {
                "payload_id": n,
                "league_id": n % 3,
                "season": 2010,
                "fetched_at": self._moment(),
                "body": make_body(),
            }
            for n in range(25)
        ]

    def sheet_rows(self) -> list[dict]:
        return self._with_repeats(
            [
                {**self._sheet_row(), "season": self._pick(2019, 2021, 2022)}
                for _ in range(400)
            ]
        )

    def sheet_files(self) -> list[dict]:
        def make_csv_body() -> str:
            header = [
                *self.draw.sample(
                    [*SHEET_FIELDS, "Odds, home", "div"], self._pick(26, 26, 22)
                ),
                "",
                "",
            ]
            rows = self._with_repeats(
                [self._sheet_row() for _ in range(self._pick(0, 12, 12, 12))]
            )
            lines = [
                [*(row.get(SHEET_FIELDS.get(name)) for name in header), "surplus"]
                for row in rows
            ]
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=self._pick("\n", "\r\n"))
            writer.writerows(
                [header, *(line[: self._pick(5, 28, 28, 29)] for line in lines)]
            )
            return self._pick("", BYTE_ORDER_MARK) + buffer.getvalue()

        paths = [
            f"{code}/{name}.csv"
            for code in ("9900", "0001", "2223", "6970")
            for name in ("E0", "E1", "É 2")
        ]
        bodies = ["", "<html>\nDown</html>", *(make_csv_body() for _ in paths[2:])]
        return [
            {"file_path": path, "fetched_at": self._moment(), "body": body}
            for path, body in zip(paths, bodies, strict=True)
        ]

    def _catalogue_season(self) -> dict:
        return {
            "competition_id": self.draw.randrange(3),
            "season_id": self.draw.randrange(2),
        }

    def catalogue_entries(self) -> list[dict]:
        return [
            {
                "entry_id": entry_id,
                **self._catalogue_season(),
                "country_name": self._pick("Here", None),
                "competition_name": self._pick("Cup", "CUP", None),
                "season_name": self._pick("2020", "2021", None),
            }
            for entry_id in range(9, 0, -1)
        ]

    def catalogue_matches(self) -> list[dict]:
        def make_match_fields() -> dict:
            day = self._pick(date(2020, 1, 1), date(2021, 1, 1), None)
            time = self._pick("15:00:00", "9:00:00", None)
            return (
                self._fields(
                    match_date=day,
                    kick_off=time,
                    home_team=self._pick(*TEAMS),
                    home_score=0,
                )
                or {}
            )

        return self._with_repeats(
            [
                {"match_id": n, **self._catalogue_season(), **make_match_fields()}
                for n in range(140)
            ]
        )

    def team_aliases(self) -> list[dict]:
        names = self.draw.sample(TEAMS, 5)
        return [
            {"alias_name": name, "team": self._pick(*names, "Pine", "Fir")}
            for name in names
        ]

    def team_logos(self) -> list[dict]:
        return [
            {"team": team, "logo_url": "https://logos.example/?a&b"}
            for team in self.draw.sample(TEAMS, 6)
        ]

    def focus_teams(self) -> list[dict]:
        return [
            {"competition": competition, "team": self._pick(*TEAMS)}
            for competition in ("E0", "E1", "OPEN")
        ]

    def division_names(self) -> list[dict]:
        return [
            {"division": "E0", "division_name": "Top"},
            {"division": "E1", "division_name": "E0"},
        ]

    def points_deductions(self) -> list[dict]:
        def make_deduction() -> dict:
            day = date(2023, 2, self._pick(1, 10, 11))
            return (
                self._fields(
                    team=self._pick(*TEAMS),
                    points=self._pick(-3, 1, 3, 50),
                    effective_date=day,
                )
                or {}
            )

        leagues = [
            (self._pick(*COMPETITIONS), self._pick(2021, 2022)) for _ in range(80)
        ]
        return [
            {"deduction_id": n, "competition": c, "season": s, **make_deduction()}
            for n, (c, s) in enumerate(leagues)
        ]

    def _nearby_day(self) -> date:
        return date.fromisoformat(self._kickoff(2022)[:10]) + timedelta(
            days=self._pick(0, 0, 1, -3, 3, 4)
        )

    def linked_fixture_payloads(self) -> list[dict]:
        def make_fixture() -> dict | None:
            status = self._fields(short=self._pick("FT", "FT", "FT", "ABD"))
            return self._fields(
                fixture=self._fields(
                    id=self._pick(1, 2),
                    date=f"{self._nearby_day()}T23:30:00+00:00",
                    status=status,
                ),
                teams=self._fields(
                    home={"name": self._pick(*TEAMS)}, away={"name": self._pick(*TEAMS)}
                ),
                goals=self._fields(home=self._goals(), away=self._goals()),
            )

        bodies = [
            self._body(
                {"response": [make_fixture() for _ in range(self._pick(0, 40, 40))]}
            )
            for _ in range(12)
        ]
        return [
            {
                "payload_id": n,
                "league_id": n % 4,
                "season": 2022,
                "fetched_at": self._moment(),
                "body": body,
            }
            for n, body in enumerate(bodies)
        ]

    def linked_catalogue_matches(self) -> list[dict]:
        def make_match_fields() -> dict:
            teams = {"home_team": self._pick(*TEAMS), "away_team": self._pick(*TEAMS)}
            return (
                self._fields(
                    match_date=self._nearby_day(),
                    home_score=self._goals(),
                    away_score=0,
                    **teams,
                )
                or {}
            )

        matches = [
            {"match_id": n, "league_id": n % 4, "season": 2022, **make_match_fields()}
            for n in range(600)
        ]
        return self._with_repeats(matches)

    def provider_links(self) -> list[dict]:
        def make_link(name: str) -> dict:
            league = {
                "league_id": self.draw.randrange(3),
                "competition": self._pick(*COMPETITIONS),
            }
            return (
                self._fields(
                    **league,
                    provider_team=name,
                    team=self._pick(name, name, *TEAMS[:1]),
                )
                or {}
            )

        providers = ["fixture", "catalogue"] * 30
        return [
            {"link_id": n, "provider": name, **make_link(self._pick(*TEAMS))}
            for n, name in enumerate(providers)
        ]

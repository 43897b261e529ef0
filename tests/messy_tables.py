"""Generate a small test dataset with frequent ties, duplicates, missing values and malformed JSON.

All names, IDs and malformed response bodies are synthetic. Values are sampled from small pools
to make collisions likely.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

LARGE_ID = 2**62 + 1
LEAGUE_IDS = ["1", "1", "1", "2", "3", "01", str(LARGE_ID), "", "None", None]
TEAM_IDS = [*map(str, range(1, 25)), "07", " 7", "7 ", str(LARGE_ID), "", "None", None]
POSITIONS = [
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "4",
    "5",
    "01",
    "0",
    "-",
    "2.0",
    " 3",
    "4\n",
    "1234567890",
    "٣",
    "",
    "None",
    None,
]
YEARS = [
    "1886",
    "1886",
    "1901",
    "1909",
    "0999",
    " 1899",
    "c. 1890",
    "1921.0",
    "19011",
    "False",
    "",
    "None",
    None,
]
COUNTRIES = [
    "Norland",
    "norland ",
    "NORLAND",
    "Éire",
    "éire",
    "Sud & Nord/*~",
    "NONE",
    "",
    "None",
    None,
]
NAMES = [
    "Alder United",
    "ALDER UNITED F.C.",
    "Alder Unitéd",
    "Alderr Unted",
    "Birch & Co",
    'Cedar, "The" Town',
    "back\\slash\ttab",
    "two\nlines\r\nand\rmore",
    " padded ",
    "Ｚephyr",
    "𝒵ephyr 😀",
    "Динамо Юг",
    "Динамо Юга",
    "Elm",
    "",
    "None",
    None,
]
LEAGUE_NAMES = ["Top Flight", "top flight", "Cup ½", "A+B League", "Shield"]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "5",
    '"[]"',
    '{"error": 404}',
    "<html>",
    '[{"team_key": "1"',
    "[] []",
    "[1]]",
    "[],[]",
]
INVALID_ELEMENTS = [None, 7, True, "text", '{"team_key": "9"}', [{"team_key": "8"}], {}]


def generate_messy_tables(seed: int) -> dict[str, list]:
    return _Generator(seed).tables()


class _Generator(random.Random):
    def tables(self) -> dict[str, list]:
        pick = self.choice
        run_times = [self.moment(datetime(2023, 1, 20), days=80) for _ in range(14)]
        run_times += [
            datetime(2023, 3, 1),
            datetime(2023, 2, 1),
            datetime(2023, 3, 12, 2, 30),
            run_times[0] + timedelta(minutes=1),
        ]
        delays = [timedelta(0), timedelta(minutes=30), timedelta(days=25)]
        return {
            "league_requests": self.rows(
                90,
                lambda: (self.league(), pick([*LEAGUE_NAMES, None]), pick(COUNTRIES)),
            ),
            "season_requests": self.rows(
                14,
                lambda: (
                    self.league(),
                    pick([2012, 2022]),
                    pick([None, -1, 0, 1, 2, 3]),
                ),
            ),
            "league_replies": self.replies(100, self.search_reply),
            "season_replies": self.replies(120, self.season_reply),
            "team_replies": self.replies(
                90, lambda: {"league_id": self.league(), "body": self.array(self.team)}
            ),
            "standing_replies": self.replies(
                150,
                lambda: {"league_id": self.league(), "body": self.array(self.standing)},
            ),
            "raw_teams": self.rows(90, self.team_row),
            "raw_standings": self.rows(70, self.standing_row),
            "team_snapshots": self.rows(
                300,
                lambda: (
                    pick(TEAM_IDS),
                    pick(NAMES[-4:]),
                    pick(COUNTRIES[-2:]),
                    "1886",
                    pick(run_times[8:]),
                ),
            ),
            "standing_snapshots": self.rows(
                1500,
                lambda: (
                    *self.standing_row(),
                    (run_at := pick(run_times)),
                    run_at + pick(delays),
                ),
            ),
            "season_standings": self.rows(500, self.season_row),
            "team_crosswalk": self.rows(
                30,
                lambda: (
                    self.sometimes(self.randint(1, 30)),
                    pick(TEAM_IDS),
                    pick(run_times[:3]),
                ),
            ),
        }

    def rows(self, count: int, factory) -> list:
        rows = [factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def replies(self, count: int, factory) -> list[dict]:
        ids = iter(self.sample(range(LARGE_ID, LARGE_ID + count), count))

        def generate_reply() -> dict:
            run_at = datetime(2023, 3, 10, 2, 10) + timedelta(
                days=self.randrange(4), hours=self.choice([0, 0, 21])
            )
            fetched_at = run_at + timedelta(minutes=self.choice([0, 0, 20, 55, 70]))
            stored_at = fetched_at + self.choice(
                [timedelta(microseconds=5), timedelta(hours=1), timedelta(days=2)]
            )
            row = {
                "reply_id": next(ids),
                "run_at": run_at,
                "fetched_at": fetched_at,
                "stored_at": stored_at,
                **factory(),
            }
            body = json.dumps(
                row["body"],
                ensure_ascii=self.random() < 0.5,
                indent=self.choice([None, None, 1]),
            )
            status = self.choice([200] * 10 + [429, None])
            return row | {
                "status": status,
                "body": self.choice(MALFORMED_BODIES) if self.random() < 0.15 else body,
                "error": None if status else "timed out",
            }

        return self.rows(count, generate_reply)

    def moment(self, start: datetime, days: int) -> datetime:
        return start + timedelta(
            days=self.randrange(days),
            seconds=self.randrange(86_400),
            microseconds=self.randrange(9),
        )

    def sometimes(self, value):
        return None if self.random() < 0.06 else value

    def league(self) -> int:
        return self.choice([1, 1, 1, 1, *range(1, 11), LARGE_ID])

    def array(self, factory) -> list:
        return [
            self.choice(INVALID_ELEMENTS) if self.random() < 0.2 else factory()
            for _ in range(self.choice([0, 1, 4, 9, 9, 9]))
        ]

    def damaged(self, **fields) -> dict:
        """Corrupt a record by randomly dropping or uppercasing keys and replacing values with nulls or other types."""
        sampled_fields = {
            key if self.random() < 0.95 else key.upper(): value
            for key, value in fields.items()
            if self.random() < 0.95
        }
        return {
            key: (
                value
                if self.random() < 0.9
                else self.choice([None, True, False, 7, 1.5, []])
            )
            for key, value in sampled_fields.items()
        }

    def team(self) -> dict:
        team_id, name, country, year = self.team_row()
        venue = self.damaged(
            venue_name=self.choice(["Park", "park", ""]),
            venue_address="1 Road",
            venue_city=self.choice(["Alder", 12]),
            venue_capacity=self.choice(["750", 900, "1,200", "0"]),
            venue_surface=self.choice(["Grass", "artificial", ""]),
        )
        players = self.array(lambda: self.damaged(name=self.choice(NAMES)))
        return self.damaged(
            team_key=team_id,
            team_name=name,
            team_country=country,
            team_founded=year,
            team_badge="b",
            venue=venue,
            players=players,
        )

    def standing(self) -> dict:
        return self.damaged(
            **dict(
                zip(
                    ["league_id", "team_id", "overall_league_position"],
                    self.standing_row(),
                )
            ),
            points=3,
        )

    def search_reply(self) -> dict:
        name = self.choice(LEAGUE_NAMES)
        country = self.choice(COUNTRIES[:6])

        def generate_result() -> dict:
            league = self.damaged(
                id=self.choice([1, 1, 2, 3, LARGE_ID, "4"]),
                name=self.choice([name, name, name + " "]),
            )
            return self.damaged(
                league=league,
                country=self.damaged(
                    name=self.choice([country, country, country.lower()])
                ),
            )

        exact_matches = [
            {
                "league": {"id": self.league(), "name": name},
                "country": {"name": country},
            }
        ] * self.choice([0, 1, 1, 2])
        return {
            "league_name": name,
            "country_name": country,
            "body": self.damaged(response=self.array(generate_result) + exact_matches),
        }

    def season_reply(self) -> dict:
        league_id = self.league()
        season = self.choice([2012, 2022, 2022])

        def generate_standing() -> dict:
            team = self.damaged(
                id=self.choice([*range(1, 20), "4", "+5", LARGE_ID, 2**63]),
                name=self.choice(NAMES),
            )
            points = self.choice([12, "12", "+4", "-0", " 1", "n/a", "9" * 20])
            return self.damaged(
                rank=self.randint(1, 4), team=team, points=points, goals_diff=-3
            )

        def generate_league_table() -> dict:
            return self.damaged(
                league_id=league_id, season=season, table=self.array(generate_standing)
            )

        body = self.damaged(
            response=[generate_league_table(), *self.array(generate_league_table)[:2]]
        )
        return {
            "league_id": league_id,
            "season": season,
            "page": self.choice([None, None, 1, 2]),
            "body": body,
        }

    def team_row(self) -> tuple:
        return (
            self.choice(TEAM_IDS),
            self.choice(NAMES),
            self.choice(COUNTRIES),
            self.choice(YEARS),
        )

    def standing_row(self) -> tuple:
        return (
            self.choice(LEAGUE_IDS),
            self.choice(TEAM_IDS[self.choice([0, 21]) :]),
            self.choice(POSITIONS),
        )

    def season_row(self) -> tuple:
        team_id = self.choice([*range(1, 60), LARGE_ID])
        league_id = team_id // 5 + (self.random() < 0.15) * self.choice([-1, 1])
        values = (
            self.randint(1, 4),
            team_id,
            self.choice(NAMES),
            self.randint(-1, 5),
            self.randint(-1, 1),
        )
        return tuple(
            map(
                self.sometimes,
                (
                    *values,
                    self.choice([2016, 2018, 2019, 2020, 2021, 2022, 2023]),
                    league_id,
                ),
            )
        )

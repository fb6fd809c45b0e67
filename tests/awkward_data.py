"""Small edge-case tables covering ties, nulls, boundary values, duplicates and malformed JSON.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import NOW, time_ago
from tickspark.settings import METRICS_TOPIC, PROCESSED_TOPIC, RAW_TOPIC

MICROSECOND = timedelta(microseconds=1)
# Boundaries of the month, today, yesterday, the retention period and the year.
BATCH_AGES_HOURS = [-390, -6, 0, 0, 18, 42, 48, 354]
SYMBOLS = [
    *["ZORQ"] * 7,
    "VEXL",
    "QUIB",
    "NARV",
    "AAA",
    "BBB",
    "CCC",
    "vexl",
    "VEXL ",
    "",
    None,
    "É币",
    "😀",
    "～",
]
SOURCES = [
    "main_detail",
    "main_detail",
    "main_markets",
    "backup_feed",
    "manual_import",
    None,
]
NAMES = ["Plain", "", None, ' "quoted" \\ ', "two\nlines\r\t", "Ж币😀 "]
PRICES = [
    None,
    0.0,
    -3.5,
    0.009999,
    0.01,
    0.37,
    1.0,
    1.0,
    99.5,
    100.0,
    999.0,
    1000.0,
    40123.25,
]
MARKET_CAPS = [
    None,
    0,
    -5,
    1,
    *(10**power + step for power in (6, 8, 9, 10, 11) for step in (-1, 0)),
]
VOLUMES = [None, 0, -1, *[100] * 20, 500, 501, 10**9]
PRICE_CHANGES = [
    None,
    0.0,
    -0.0,
    1.99,
    2.0,
    -5.0,
    10.0,
    -10.0,
    10.001,
    10.125,
    -10.375,
    10.135,
    15.0,
    -15.5,
    1234.5,
]
RANKS = [None, 0, -1, *[1, 2, 3] * 4]
COUNTS = [None, -1, 0, 8, 19, 20, 20, 21]
PERCENTAGES = [None, -0.1, 0.0, 39.9, 40.0, 50.0, 100.0, 100.1]
TOPICS = [*[RAW_TOPIC] * 8, PROCESSED_TOPIC, METRICS_TOPIC, RAW_TOPIC.upper()]
HTTP_STATUSES = [*[200] * 10, 203, 399, 400, 429, 502, None]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    " { } ",
    "[]",
    "[1]",
    "[null]",
    "7",
    '"text"',
    "<html>",
    "plain words",
]


class EdgeCaseTables:
    """Test data generator. Each public method returns rows for the table of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.history = [self._tick() for _ in range(1500)]

    def price_ticks(self) -> list[dict]:
        return self._numbered("tick_id", self.history)

    def incoming_ticks(self) -> list[dict]:
        time_columns = ("fetch_timestamp", "last_updated", "ath_date", "atl_date")
        ticks = [self._known_or_new_tick() for _ in range(300)]
        rows = [
            {
                **tick,
                "run_id": 1,
                **{name: self._time_text(tick[name]) for name in time_columns},
            }
            for tick in ticks
        ]
        return self._numbered("record_id", rows)

    def coin_responses(self) -> list[dict]:
        responses = [
            {
                **self._response(self._coin_body()),
                "run_id": self.pick(range(80)),
                "coin_id": self.pick("abcd"),
            }
            for _ in range(250)
        ]
        return self._numbered("response_id", responses + responses[:30])

    def feed_responses(self) -> list[dict]:
        builders = {
            "markets": lambda: self._list_of(self._markets_entry),
            "global": lambda: {
                "data": self.pick(
                    [self._global_data(), self._global_data(), {}, [], None]
                )
            },
            "trending": lambda: {"coins": self._list_of(self._trending_entry)},
            "fear_greed": lambda: {"data": self._list_of(self._fear_greed_entry)},
        }
        rows = [
            {**self._response(build()), "endpoint": endpoint}
            for endpoint, build in builders.items()
            for _ in range(70)
        ]
        return self._numbered("response_id", rows + rows[::9])

    def topic_messages(self) -> list[dict]:
        rows = [
            {
                "topic": self.pick(TOPICS),
                "partition_id": self.pick(range(3)),
                "message_offset": 3 * index + self.pick([0, 2**40]),
                "message_key": self.pick(SYMBOLS),
                "message_value": self._json(self._tick_value()),
                "message_timestamp": self._time_or_null(),
            }
            for index in range(700)
        ]
        return rows + rows[::7] + rows[:1] * 50

    def consumer_commits(self) -> list[dict]:
        rows = [
            {
                "consumer_group": self.pick(
                    ["archiver", "archiver", "enricher", "Archiver"]
                ),
                "topic": self.pick([*TOPICS, "silent"]),
                "partition_id": self.pick([0, 1, 7]),
                "next_offset": self.pick([0, 3 * self.pick(range(700)), 2**41]),
                "committed_at": self._time(),
            }
            for _ in range(80)
        ]
        return self._numbered("commit_id", rows)

    def send_log(self) -> list[dict]:
        rows = [
            {
                "cycle_id": self.pick(range(8)),
                "producer_id": self.pick("pq"),
                "topic": self.pick(TOPICS),
                "message_key": self.pick(SYMBOLS),
                "sent_at": self._time(),
                "outcome": self.pick(
                    ["sent", "sent", "Sent", "timeout", "broker_error", "error", None]
                ),
            }
            for _ in range(150)
        ]
        sends = self._numbered("send_id", rows)
        return sends + sends[::5]

    def task_attempts(self) -> list[dict]:
        rows = [
            {
                "run_id": self.pick(range(40)),
                "run_timestamp": self._time(),
                "task": self.pick(["fetch", "publish", "store", "upload", "Upload"]),
                "try_number": self.pick([1, 1, 2, 3, 4]),
                "state": self.pick(
                    [*["success"] * 5, "failed", "failed", "skipped", None]
                ),
                "record_count": self.pick(COUNTS),
                "started_at": self._time(),
                "ended_at": self._time_or_null(),
            }
            for _ in range(400)
        ]
        return self._numbered("attempt_id", rows)

    def run_metrics(self) -> list[dict]:
        rows = [
            {
                "run_timestamp": self._time_or_null(),
                **{
                    name: self.pick(COUNTS)
                    for name in ("messages_sent", "records_stored", "records_uploaded")
                },
                "upload_status": self.pick(["success", "failed", None]),
            }
            for _ in range(300)
        ]
        return self._numbered("metric_id", rows)

    def market_overviews(self) -> list[dict]:
        rows = [
            {
                "fetch_timestamp": self._time_or_null(),
                "data_source": self.pick([*SOURCES, ""]),
                "total_market_cap_usd": self.pick([None, 0.0, -1.0, 1e12, 2e12, 3e12]),
                "total_volume_24h_usd": self.pick(PRICES),
                "bitcoin_dominance_percentage": self.pick(PERCENTAGES),
                "ethereum_dominance_percentage": self.pick(PERCENTAGES),
                "active_cryptocurrencies": self.pick(COUNTS),
                "market_cap_change_percentage_24h": self.pick(PRICE_CHANGES),
            }
            for _ in range(80)
        ]
        return self._numbered("overview_id", rows)

    def bucket_objects(self) -> list[dict]:
        prefixes = [
            "raw-data/",
            "processed-data/",
            "tick-data/",
            "raw-data-old/",
            "Raw-Data/",
            "x/raw-data/",
            "",
        ]
        names = [
            "a.json",
            "B.JSON",
            "c.json.gz",
            "no_dot",
            "dot.",
            "v1.2/file",
            "raw-data/d.json",
            "é 币.Par quet ",
        ]
        keys = [
            f"{prefix}{number}{name}"
            for prefix in prefixes
            for name in names
            for number in range(4)
        ]
        return [
            {
                "object_key": key,
                "size_bytes": self.pick([0, 2**17, 2**32]),
                "last_modified": self._time(),
                "etag": "e",
            }
            for key in self.random.sample(keys, 180)
        ]

    def job_settings(self) -> list[dict]:
        settings = {
            "data_retention_days": 2,
            "price_change_24h_percent": 5.0,
            "volume_spike_multiplier": 5.0,
            "market_cap_change_percent": 15.0,
            "supported_coins": ["a", " a", "b ", "", " ", None, "never asked", "\tc"],
        }
        other_settings = {
            **settings,
            "settings_id": "Default",
            "data_retention_days": 1,
            "supported_coins": ["d"],
        }
        return [other_settings, {**settings, "settings_id": "default"}]

    def _numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        ids = self.random.sample(range(10 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]

    def _time(self) -> datetime:
        """Return a recent whole hour (with frequent ties) or a retention cutoff, sometimes offset by a microsecond."""
        cutoff = time_ago(days=self.pick([1, 30, 90, 365]))
        hours = [
            time_ago(hours=self.pick(range(-7, 30))),
            *(time_ago(hours=6 * self.pick(range(44))) for _ in range(4)),
        ]
        return (
            self.pick([time_ago(hours=1), cutoff, *hours])
            + self.pick([0, 0, 0, 1, -1]) * MICROSECOND
        )

    def _time_or_null(self) -> datetime | None:
        return None if self.random.random() < 0.05 else self._time()

    def _time_text(self, timestamp: datetime | None) -> str | None:
        if timestamp is None:
            return self.pick(
                [
                    None,
                    "",
                    "n/a",
                    "2025-02-30T08:15:00Z",
                    "2025-01-15",
                    "2025-01-15 10:00:00",
                ]
            )
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.pick(
            [
                naive_iso,
                naive_iso + "Z",
                timestamp.astimezone(timezone(-timedelta(hours=9.5))).isoformat(),
            ]
        )

    def _tick(self) -> dict:
        symbol = self.pick(SYMBOLS)
        return {
            "coin_id": self.pick(
                [f"{symbol}-coin"] * 200 + [None] * 5 + ["AAA-coin", "shared"]
            ),
            "symbol": symbol,
            "name": self.pick(NAMES),
            "current_price_usd": self.pick(PRICES),
            "market_cap_usd": self.pick(MARKET_CAPS),
            "total_volume_usd": self.pick(VOLUMES),
            "price_change_percentage_24h": self.pick(PRICE_CHANGES),
            "market_cap_change_percentage_24h": self.pick(PRICE_CHANGES),
            "market_cap_rank": self.pick(RANKS),
            "ath": self.pick(PRICES),
            **{
                name: self._time_or_null()
                for name in ("fetch_timestamp", "last_updated", "ath_date", "atl_date")
            },
            "batch_timestamp": time_ago(
                hours=self.pick(BATCH_AGES_HOURS), microseconds=self.pick([0, 1])
            ),
            "data_source": self.pick(SOURCES),
            "sparkline_7d": self.pick(
                [None, self.random.choices(PRICES, k=self.pick(range(5)))]
            ),
        }

    def _known_or_new_tick(self) -> dict:
        return self.pick([self.pick(self.history), self._tick()])

    def _number(self, values: list) -> object:
        return self.pick(
            values
            if self.random.random() < 0.85
            else ["n/a", "12", True, [1], {"usd": 1}]
        )

    def _amount(self) -> object:
        return self._number([*MARKET_CAPS, -0.5, 0.5, 999_999.5, 1.5e16])

    def _sparse(self, **fields: object) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def _list_of(self, factory) -> list:
        return [
            factory() if self.random.random() < 0.95 else self.pick([None, 3])
            for _ in range(self.pick(range(5)))
        ]

    def _identity(self) -> dict:
        tick = self._tick()
        symbol = self.pick([tick["symbol"] and tick["symbol"].lower()] * 9 + [42])
        return {
            "id": tick["coin_id"],
            "symbol": symbol,
            "name": tick["name"],
            "market_cap_rank": self._number(RANKS),
        }

    def _sparkline(self) -> dict:
        return self._sparse(
            price=self.pick([None, "n/a", [], [self._number(PRICES) for _ in range(3)]])
        )

    def _coin_body(self) -> dict:
        market_data = self._sparse(
            current_price=self._sparse(usd=self._number(PRICES)),
            market_cap=self._sparse(usd=self._amount()),
            total_volume=self.pick([{"usd": self._amount()}, 5]),
            ath={"usd": self._number(PRICES)},
            ath_date={"usd": self._time_text(self._time_or_null())},
            price_change_percentage_24h=self._number(PRICE_CHANGES),
            sparkline_7d=self._sparkline(),
            sparkline_in_7d=self._sparkline(),
        )
        return self._sparse(
            **self._identity(),
            market_data=market_data,
            last_updated=self.pick([2025, NOW.isoformat()]),
        )

    def _markets_entry(self) -> dict:
        return self._sparse(
            **self._identity(),
            current_price=self._number(PRICES),
            market_cap=self._amount(),
            total_volume=self._amount(),
            ath=self._number(PRICES),
            ath_date=self._time_text(self._time_or_null()),
            price_change_percentage_24h=self._number(PRICE_CHANGES),
            price_change_percentage_1h_in_currency=self._number(PRICE_CHANGES),
            sparkline_in_7d=self._sparkline(),
        )

    def _global_data(self) -> dict:
        return self._sparse(
            total_market_cap={"usd": self._amount()},
            total_volume=self._sparse(usd=self._amount()),
            market_cap_percentage=self._sparse(
                btc=self._number(PERCENTAGES), eth=self._number(PERCENTAGES)
            ),
            active_cryptocurrencies=self._number(COUNTS),
        )

    def _trending_entry(self) -> dict:
        return self._sparse(
            item=self._sparse(**self._identity(), score=self._number(COUNTS))
        )

    def _fear_greed_entry(self) -> dict:
        value = self.pick(["0", "55", "071", "250", "-4", None, "", "n/a", "5.5", 77])
        return self._sparse(
            value=value, value_classification=self.pick(NAMES), timestamp="1736899200"
        )

    def _tick_value(self) -> dict:
        tick = self._known_or_new_tick()
        return self._sparse(
            symbol=self.pick([tick["symbol"]] * 9 + [42]),
            data_source=tick["data_source"],
            current_price_usd=self._number([tick["current_price_usd"]]),
            market_cap_usd=self._amount(),
            total_volume_usd=self._amount(),
            price_change_percentage_24h=self._number(PRICE_CHANGES),
            fetch_timestamp=self._time_text(tick["fetch_timestamp"]),
            producer_timestamp=self._time_text(self._time_or_null()),
            fetch_method="bulk_api",
        )

    def _json(self, payload: object) -> str | None:
        text = json.dumps(
            payload, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        return self.pick(
            [
                *[text] * 12,
                f"\n {text} ",
                text[:-1],
                text + " x",
                self.pick(INVALID_PAYLOADS),
            ]
        )

    def _response(self, payload: object) -> dict:
        return {
            "fetch_timestamp": self.pick(
                [
                    time_ago(hours=1),
                    time_ago(days=self.pick(range(5)), hours=18),
                    time_ago(days=31),
                ]
            ),
            "data_source": self.pick(SOURCES[:-1]),
            "http_status": self.pick(HTTP_STATUSES),
            "body": self._json(payload),
        }

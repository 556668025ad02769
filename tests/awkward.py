"""Small synthetic raw tables that consist mostly of edge cases.

Values are sampled from small pools of boundary values for the jobs, so ties, exact gaps, month
ends, duplicates, nulls, unmatched keys and cycles all occur many times.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from growthlens.sources.tables import SCHEMAS
from tests.support import arrow_table

_MONTHS = [
    date(year, month, 1)
    for year, months in {
        2023: [12],
        2024: [1, 2, 3, 4, 6, 7],
        2025: [1, 2, 3, 4, 6, 7],
        2026: [1, 2, 4, 5, 6, 7],
    }.items()
    for month in months
]
# In the test session time zone, DST skips an hour on the first date and repeats one on the second.
_DST_TRANSITION_DATES = [date(2025, 3, 9), date(2025, 11, 2)]
_ONE_MICROSECOND = timedelta(microseconds=1)
_HALF_HOUR = timedelta(minutes=30)
_EVENT_GAPS = [
    timedelta(0),
    _ONE_MICROSECOND,
    timedelta(minutes=7),
    _HALF_HOUR,
    _HALF_HOUR + _ONE_MICROSECOND,
]
_AMOUNTS = [None, "0", "0.01", "10", "10", "25.55", "-10", "-0.05", "1000"]
_EVENT_TYPES = [
    "view_product",
    "add_to_cart",
    "purchase",
    "file_created",
    "file_shared",
    "login",
]


class _EdgeCaseSampler(Random):
    def pick(self, *values):
        return self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def key(self, max_key: int) -> int:
        """Sample a skewed key: about a third of the rows get key 1."""
        return 1 if self.random() < 0.33 else self.randint(-1, max_key)

    def day(self) -> date:
        if self.random() < 0.1:
            return self.choice(_DST_TRANSITION_DATES)
        return self.choice(_MONTHS) + timedelta(
            self.pick(-2, -1, -1, 0, 0, 1, 5, 6, 14)
        )

    def moment(self, day: date) -> datetime:
        time_of_day = self.pick(
            time(0), time(0), time(1, 30), time(1, 59, 59), time(23, 45)
        )
        return datetime.combine(day, time_of_day)

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + self.pick(
            -_ONE_MICROSECOND,
            timedelta(1),
            timedelta(1) + _ONE_MICROSECOND,
            timedelta(400),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 5
        self.shuffle(rows)
        return rows


def _generate_product_tables(pools: _EdgeCaseSampler) -> dict[str, list[tuple]]:
    signup_dates = {user_id: pools.day() for user_id in range(-1, 61)}
    events = []
    for _ in range(260):
        user_id = pools.key(60)
        near_signup = signup_dates[user_id] + timedelta(
            pools.pick(-1, 0, 1, 2, 3, 6, 7, 7, 8, 14, 21)
        )
        event_time = pools.moment(pools.pick(near_signup, near_signup, pools.day()))
        for _ in range(pools.randint(1, 6)):
            values = (
                user_id,
                pools.key(25),
                event_time,
                pools.pick(*_EVENT_TYPES, "File_Shared", " purchase"),
                pools.pick("a", "A", "b", "é" * 300 + "1", "é" * 300 + "2", None),
            )
            events.append(
                (len(events), *map(pools.or_null, values), pools.arrival(event_time))
            )
            event_time += pools.choice(_EVENT_GAPS)
    users = [
        (user_id, pools.or_null(signup_date), None, pools.pick("DE", "de", "US", None))
        for user_id, signup_date in [
            *signup_dates.items(),
            (90, date(2027, 1, 1)),
            (91, pools.day()),
        ]
        if user_id % 10 != 7
    ]
    return {"user_events": pools.with_copies(events), "app_users": users}


def _generate_billing_tables(pools: _EdgeCaseSampler) -> dict[str, list[tuple]]:
    subscriptions = []
    for _ in range(150):
        start = pools.day()
        term_end = start + timedelta(
            pools.pick(-1, 0, 0, 1, 13, 27, 28, 29, 30, 58, 60, 90)
        )
        end = pools.pick(term_end, term_end, term_end, term_end, pools.day())
        plan = pools.pick("solo", "SOLO", "team")
        seats = pools.pick(0, 1, 5)
        values = (pools.key(45), plan, seats, pools.choice(_AMOUNTS), start, end)
        subscriptions.append((pools.key(80), *map(pools.or_null, values)))
    accounts = [
        (
            account_id,
            "name",
            pools.pick("east", "East", "west", None),
            pools.pick("small", "large", None),
        )
        for account_id in range(40)
    ]
    inactive_account = (99, None, "polar", "small")
    return {
        "subscriptions": list(dict.fromkeys(subscriptions)),
        "accounts": [*accounts, inactive_account],
    }


def _generate_payment_tables(pools: _EdgeCaseSampler) -> dict[str, list[tuple]]:
    payments, payment_events = [], []
    for index in range(400):
        transaction_id = index * 3_000_000 - 5
        created_at = pools.moment(pools.day())
        values = (
            pools.key(14) if index % 9 else 100 + index // 20,
            pools.key(8),
            created_at,
            pools.choice(_AMOUNTS),
            pools.pick("EUR", "EUR", "USD", "USD", "usd", "ISK"),
            pools.pick("card", "Card", "debit"),
            pools.pick(
                "authorized",
                "authorized",
                "declined",
                "refunded",
                "chargeback",
                "other",
            ),
        )
        if index % 20:
            payments.append((transaction_id, *map(pools.or_null, values)))
        for _ in range(pools.pick(0, 1, 1, 2, 3, 6)):
            event_time = created_at + pools.pick(
                *_EVENT_GAPS, -_ONE_MICROSECOND, timedelta(3)
            )
            event_type = pools.pick(
                *["authorized", "failed"] * 2, "pending", "AUTHORIZED"
            )
            reason = pools.pick("Z", "a", "é", "Ａ", "\U0001f600", "", None)
            nullable_time = pools.or_null(event_time)
            nullable_type = pools.or_null(event_type)
            payment_events.append(
                (
                    transaction_id,
                    nullable_time,
                    nullable_type,
                    reason,
                    pools.arrival(event_time),
                )
            )
    rate_keys = {
        (pools.day(), pools.pick("USD", "USD", "EUR")): None for _ in range(200)
    }
    return {
        "payments": pools.with_copies(payments),
        "payment_events": pools.with_copies(payment_events),
        "fx_rates": [
            (*rate_key, pools.pick("0.913377", "0.000001", "1.5"))
            for rate_key in rate_keys
        ],
        "merchants": [
            (
                merchant_id,
                pools.or_null("shop"),
                pools.pick("GB", "FR", None),
                "basic",
                pools.day(),
            )
            for merchant_id in [*range(12), *range(100, 115)]
        ],
    }


def _generate_supply_tables(pools: _EdgeCaseSampler) -> dict[str, list[tuple]]:
    inventory = [
        (
            pools.or_null(
                pools.pick(f"sku-{pools.key(12)}", "SKU-1", f"sku-{pools.key(12)}")
            ),
            pools.or_null(date(2024, 2, 24) + timedelta(pools.randint(0, 11))),
            pools.pick(0, 0, 0, 0, 0, 1, -3, 7, None),
        )
        for _ in range(350)
    ]
    orders = []
    for _ in range(400):
        plant = pools.pick("north", "North", None)
        month_start = pools.choice(_MONTHS[:5])
        spend = pools.choice(_AMOUNTS)
        units = pools.pick(0, 0, 0, 3, 2**31 - 1, None)
        values = (
            pools.key(6),
            plant,
            month_start - timedelta(pools.pick(0, 1)),
            spend,
            pools.day(),
        )
        orders.append((*map(pools.or_null, values), units))
    long_tail_orders = [
        (key, "south", pools.day(), pools.choice(_AMOUNTS), None, None)
        for key in range(60)
    ]
    return {
        "inventory": pools.with_copies(inventory),
        "supplier_orders": pools.with_copies(orders + long_tail_orders),
    }


def _generate_employee_tables(pools: _EdgeCaseSampler) -> dict[str, list[tuple]]:
    ids = [
        -(2**63),
        -4,
        -3,
        -1,
        0,
        *range(1, 60),
        *range(100, 200, 3),
        2**63 - 2,
        2**63 - 1,
    ]
    managers = {
        employee_id: pools.pick(
            1,
            employee_id,
            None,
            9999,
            *pools.choices(ids, k=14),
            *[ids[index - 1]] * 14,
        )
        for index, employee_id in enumerate(ids)
    }
    cycle = pools.sample(ids, pools.randint(2, 11))
    managers.update(zip(cycle, [*cycle[1:], cycle[0]]))
    return {
        "employees": [
            (
                employee_id,
                managers[employee_id],
                pools.or_null(pools.pick("Ana", "Bo > Cy", "Ðé\t'x'", "")),
                pools.pick("one", "one", "One", "two", None),
                pools.pick(10, 10, 20, 30, 2**31 - 1, None),
            )
            for employee_id in pools.sample(ids, len(ids) - pools.randint(0, 3))
        ]
    }


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    pools = _EdgeCaseSampler(seed)
    purchases = [
        (
            pools.or_null(pools.key(70)),
            pools.or_null(pools.day()),
            pools.choice(_AMOUNTS),
        )
        for _ in range(300)
    ]
    rows_by_table = {"purchases": pools.with_copies(purchases)}
    for generate in (
        _generate_product_tables,
        _generate_billing_tables,
        _generate_payment_tables,
        _generate_supply_tables,
        _generate_employee_tables,
    ):
        rows_by_table.update(generate(pools))
    return rows_by_table


def write_tables(
    folder: Path,
    rows_by_table: Mapping[str, Sequence[tuple]],
    as_empty_folders: Sequence[str] = (),
) -> str:
    """Write each raw table as a single Parquet file, which is empty if no rows are given.

    Tables in ``as_empty_folders`` are created as empty directories to be populated later.
    """
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in as_empty_folders:
            path.mkdir()
        else:
            pq.write_table(arrow_table(schema, rows_by_table.get(name, [])), path)
    return str(folder)

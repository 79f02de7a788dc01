"""Random test tables with low-cardinality keys and most timestamps at or near rule boundaries."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import BOM, days_ago, build_offer_version_rows, build_worksheet

AGES = [
    -3,
    0,
    1,
    1,
    1,
    2,
    3,
    6,
    30,
    31,
    32,
    59,
    60,
    61,
    62,
    66,
    67,
    114,
    115,
    120,
    121,
    181,
    214,
]
CLOCKS = [
    "00:00",
    "00:00",
    "00:00:00.000001",
    "02:30",
    "05:59:59",
    "06:00",
    "23:59:59.999999",
]
LAGS = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 6, 24, 30, 168, 169, 900)]
AMOUNTS = [Decimal(text) for text in ("-5.00", "0.00", "10.00", "10.00", "250.55")]
IDS = range(-40, 200)
CARDS = range(1, 500)
HOUSE_CARD = 1

SENT_STEPS = [
    (1, 1),
    (1, 1),
    (1, 2),
    (1, 3),
    (1, 6),
    (1, 60),
    (2, 30),
    (2, 33),
    (2, 3),
    (3, 1),
]
STATUSES = ["sent"] * 5 + ["failed"] * 5 + ["Sent", "failed "]

# Offers that differ only in case, whitespace or Unicode normalization, plus three missing values.
CELLS = [
    "Gift",
    "gift",
    "Gift ",
    " ",
    "0",
    "n/A",
    'a "b",\n\tc',
    "й",
    "и\N{COMBINING BREVE}",
]
CELLS += ["N/A", "", None]

# Deliberately malformed, duplicate and out-of-range labels.
LABELS = [
    "3 День",
    "3  день",
    "03 день",
    "3 день\n",
    "３ день",
    "30 день",
    "90 день",
    "1000 день",
]
LABELS += [None]

# Deliberately dirty CSV lines and headers.
LINES = [
    "{}",
    "{}",
    "{}.0",
    "{}.00",
    ' "{}" ',
    '" {}"',
    '""{}""',
    "+{}",
    "{}\t",
    "{}\r",
    "{}e1",
]
LINES += ['"{}', "", '""', '"', "push_id", "-", "１２", "-0", "0" * 30 + "5"]
LINES += [str(2**63), str(-(2**63))]
HEADERS = (
    ["push_id"] * 6
    + [f"{BOM}push_id"] * 3
    + [f"{BOM}{BOM}push_id", "push_id ", "id", ""]
)


class RandomValueGenerator(random.Random):
    """Random value generator for test table columns."""

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def mostly(self, default, *alternatives, weight=5):
        return self.choice([default] * weight + list(alternatives))

    def moment(self) -> datetime:
        return days_ago(
            self.choice([*AGES, *self.sample(range(330), 8)]), self.choice(CLOCKS)
        )

    def lag(self) -> timedelta:
        return self.choice(LAGS)

    def with_redeliveries(self, rows: list[tuple]) -> list[tuple]:
        redelivered_rows = self.sample(rows, len(rows) // 6)
        return rows + [(*row[:-1], row[-1] + self.lag()) for row in redelivered_rows]


def generate_random_tables(
    seed: int, null_buyer: bool = False
) -> dict[str, list[tuple]]:
    """Generate rows for all tables except workbooks, optionally adding a buyer with a null ID."""
    rng = RandomValueGenerator(seed)
    directory = _generate_directory(rng)
    receipts, sales = _purchases(rng)

    order_ids = {row[0] for row in sales} - {None}
    online_cards = {row[1] for row in receipts if row[0] in order_ids} - {None}
    directory = [
        row for row in directory if row[0] is not None or row[1] not in online_cards
    ]
    if null_buyer:
        directory.append((None, min(online_cards), days_ago(5), days_ago(5)))

    trial_cards = [
        (
            push_id,
            rng.mostly(card, 4),
            created_at and rng.mostly(created_at, rng.moment(), weight=4).date(),
        )
        for push_id, card, created_at, _ in rng.choices(directory, k=300)
        if push_id is not None or null_buyer
    ]
    return {
        "client_cards": rng.with_redeliveries(directory),
        "trial_cards": [*trial_cards, (None, None, None)],
        "receipts": rng.with_redeliveries(receipts),
        "online_sales": rng.with_redeliveries(sales),
        "registry": [(rng.maybe(rng.randrange(-50, 210)),) for _ in range(300)],
        "registry_files": _generate_registry_copies(rng),
        "offer_sheet": list(build_worksheet(lambda *_: rng.choice(CELLS)).items()),
        "offer_versions": _generate_offer_versions(rng),
        "message_log": _attempts(rng, directory, receipts),
    }


def _generate_directory(rng: RandomValueGenerator) -> list[tuple]:
    rows = []
    for _ in range(420):
        created_at = rng.moment()
        row = (
            rng.maybe(rng.choice(IDS)),
            rng.maybe(rng.choice(CARDS)),
            rng.maybe(created_at),
        )
        rows.append((*row, min(created_at + rng.lag(), days_ago(0, "10:00"))))
    return rows + [(7, card, days_ago(90), days_ago(90)) for card in (HOUSE_CARD, 2, 3)]


def _purchases(rng: RandomValueGenerator) -> tuple[list[tuple], list[tuple]]:
    receipts, sales = [], []
    for receipt_id in range(700):
        purchased_at = rng.moment()
        card = rng.maybe(HOUSE_CARD if rng.random() < 0.3 else rng.choice(CARDS))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            amount = rng.maybe(rng.choice(AMOUNTS))
            version = (
                rng.maybe(purchased_at + rng.choice(LAGS[:4])),
                amount,
                purchased_at + rng.lag(),
            )
            receipts.append((rng.maybe(receipt_id), rng.mostly(card, 2, 3), *version))
        if rng.random() < 0.14:
            order_id = rng.maybe(rng.mostly(receipt_id, -receipt_id, weight=9))
            for line_no in (1, 2):
                sales.append(
                    (
                        order_id,
                        rng.maybe(line_no),
                        purchased_at + rng.choice([1, -1]) * rng.lag(),
                    )
                )
    return receipts, sales


def _attempts(
    rng: RandomValueGenerator, directory: list[tuple], receipts: list[tuple]
) -> list[tuple]:
    """Generate send attempts on or near due dates, plus some about one step before a receipt."""
    rows = []
    for push_id, card, created_at, _ in directory:
        for round_no, step in rng.choices(SENT_STEPS, k=6 if created_at else 0):
            days = round_no * step + rng.mostly(0, 1)
            rows.append((push_id, round_no, step, created_at + timedelta(days=days)))
        for _, _, purchased_at, *_ in [
            row for row in receipts if row[1] == card and row[2]
        ][:4]:
            sent_at = purchased_at - timedelta(
                hours=rng.choice([0, 47, 48, 71, 72, 143, 144])
            )
            rows += [(push_id, *step, sent_at) for step in rng.sample(SENT_STEPS, 2)]
    rows = [
        (n, *map(rng.maybe, (*row, rng.choice(STATUSES)))) for n, row in enumerate(rows)
    ]
    return rows + rng.sample(rows, len(rows) // 6)


def _generate_offer_versions(rng: RandomValueGenerator) -> list[tuple]:
    rows = build_offer_version_rows(
        "notes.xlsx", days_ago(1), {1: ["Nothing but a title"]}
    )
    for plan_no in range(4):
        sheet = build_worksheet(lambda *_: rng.choice(CELLS))
        for hours in rng.sample([1, 2, 3, 30, 31, 700, 730, 2000], 6):
            for _ in range(20):
                sheet[rng.choice([4, 5, 8, 15, 19])][rng.randrange(1, 22)] = rng.choice(
                    CELLS
                )
            snapshot = {row_no: list(cells) for row_no, cells in sheet.items()}
            defect_type = rng.randrange(7)
            if defect_type == 0:
                snapshot[rng.choice([3, 14])][rng.randrange(1, 22)] = rng.choice(LABELS)
            elif defect_type == 1:
                snapshot[rng.choice([3, 14])][0] = rng.choice(LABELS)
            elif defect_type == 2:
                del snapshot[rng.choice([3, 6, 14, 17])]
            elif defect_type == 3:
                snapshot[5] = snapshot[5][: rng.randrange(8)]
            rows += build_offer_version_rows(
                f"plan {plan_no}.xlsx", days_ago(0) - timedelta(hours=hours), snapshot
            )
    return rows


def _generate_registry_copies(rng: RandomValueGenerator) -> list[tuple]:
    files = {
        "empty.csv": "",
        "mark.csv": BOM,
        "_a/.b c+%20=[1]:.csv": f"push_id\n{2**63 - 1}.0",
    }
    files |= {"b.csv.gz": "push_id\n-77\n", "../up//.": "push_id\n-78\n"}
    for file_no in range(25):
        num_lines = rng.randrange(12)
        lines = [
            rng.choice(LINES).format(rng.randrange(-60, 300)) for _ in range(num_lines)
        ]
        text = rng.choice(["\n", "\r\n"]).join([rng.choice(HEADERS), *lines])
        line_ending = rng.choice(["", "\n", "\r\n", "\r"])
        files[f"desk {file_no % 3}/копия {file_no}.csv"] = text + line_ending
    return list(files.items())

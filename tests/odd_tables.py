"""Small input tables made up mostly of edge cases. All data is synthetic and deliberately corrupted.

IDs are drawn from small pools to produce duplicates and collisions, and any JSON field may be missing or have the wrong type.
"""

import datetime
import json
import random

from tests.support import timestamp_at

EDGE_CASE_VALUES = [
    *(None, True, False, 0, 7, -3.7, 2.675, 0.125, 1.005),
    *(
        "",
        " ",
        "0",
        "false",
        "true",
        "12.5",
        " 7 ",
        "3.7",
        "1e2",
        "12,5",
        "1d",
        "NaN",
        "inf",
        ".5",
        "\xa0x\t",
        "é😀\n",
    ),
    *(
        [],
        {},
        [None],
        [1, "a", ""],
        [{}],
        [[]],
        {"value": 3.25},
        {"value": [1]},
        {"name": None, "value": "4.5"},
    ),
]
DATES = [
    *(
        "2021-02-16",
        "2021-02-17",
        "2022-11-30",
        "2022-12-31",
        "2023-1-5",
        "2023-02-10",
        "2023-03-31T23:30:00-05:00",
    ),
    *(
        "2023-04-01",
        "2023-06-29",
        "2023-06-30",
        "2023-07-01",
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
        "2024-03-31",
    ),
    *(
        "2024-02-30",
        "05/01/2024",
        "2024",
        "2024-1-5 08:00",
        "",
        "0001-01-01",
        "0000-01-01",
        "2024-1-15\n",
    ),
]
CUSTOMER_IDS = [f"c{n}" for n in range(25)] + ["C1", " c1", "7", "", "None"]
PRODUCT_IDS = [f"p{n}" for n in range(25)] + ["P1", "p1 ", "7", "", "None"]
INVOICE_IDS = [f"i{n}" for n in range(60)] + ["I1", " i1 ", "7", "", " \t"]
CODES = [f"A{n}" for n in range(8)] + ["a1 ", ""]
NAMES = [
    "Tubo de cobre 12 mm liso",
    "tubo  de COBRE 12 mm liso",
    "Tubo de cobre 12 mm lisa",
    "Lija 😀",
    "ab",
    "ñ" * 256,
]
NUMBERS = [f"FV-{n}" for n in range(0, 60, 2)] + [
    "NC-004",
    "4",
    "FV-",
    "9" * 18,
    "9" * 19,
    "FV-70\n",
]
LOAD_TIMES = [
    datetime.datetime(*day, 2)
    for day in [(2022, 3, 1), (2023, 5, 31), (2023, 6, 1), (2023, 7, 1)]
]


class _TableGenerator(random.Random):
    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def maybe(self, choices: list):
        return None if self.random() < 0.1 else self.choice(choices)

    def time(self) -> datetime.datetime:
        return timestamp_at(
            self.choice([0, 1, 2, 31, 45, 80]) * 86400 + self.choice([0, 0.5, 60])
        )

    def spoil(self, value, corruption_rate: float = 0.06):
        if self.random() < corruption_rate:
            return self.choice(EDGE_CASE_VALUES)
        if isinstance(value, dict):
            return {
                name: self.spoil(child, corruption_rate)
                for name, child in value.items()
                if self.random() > corruption_rate
            }
        return (
            [self.spoil(child, corruption_rate) for child in value]
            if isinstance(value, list)
            else value
        )

    def text(self, value) -> str:
        text = json.dumps(value, sort_keys=True, ensure_ascii=self.random() < 0.5)
        return self.choices(
            [text, text[: len(text) // 2], text + "]} x", f" {text}\n"], [91, 3, 3, 3]
        )[0]

    def customer(self):
        return {
            "id": self.choice(CUSTOMER_IDS),
            "type": "Customer",
            "identification": "900",
            "name": ["Ana", self.choice(["Paz", "Sol"])],
            "active": True,
            "vat_responsible": False,
            "email": "ana@example.com",
            "id_type": {"name": "Tax"},
            "fiscal_responsibilities": [{"name": "R1"}],
            "address": {"address": "Street 1"},
            "city": {"city_name": "A", "state_name": "B"},
            "phones": [{"number": "111"}],
            "metadata": {"created": self.choice(DATES)},
        }

    def product(self):
        def make_price():
            return {
                "name": "General",
                "value": self.choice([10.5, 20.25, 3, *EDGE_CASE_VALUES]),
            }

        return {
            "id": self.choice(PRODUCT_IDS),
            "code": self.choice(CODES),
            "name": self.choices(NAMES, [9, 9, 9, 9, 9, 1])[0],
            "active": True,
            "stock_control": True,
            "tax_included": self.choice(EDGE_CASE_VALUES),
            "available_quantity": self.choice(
                [self.randint(-2, 50), self.choice(EDGE_CASE_VALUES)]
            ),
            "account_group": {"name": "Tools"},
            "unit": {"unit_label": "kg"},
            "additional_fields": {"brand": "Ñ"},
            "prices": self.some(
                lambda: {
                    "currency_code": "LOC",
                    "price_list": self.some(make_price, 3),
                },
                3,
            ),
            "warehouses": self.some(lambda: {"id": 1, "quantity": 4}, 2),
            "metadata": {"created": self.choice(DATES), "last_updated": None},
        }

    def invoice(self):
        def make_item():
            return {
                "id": self.choice(["a", "b", " a", "None", ""]),
                "code": self.choice(CODES),
                "description": "Thing",
                "quantity": self.choice([1, 2, -1, 0.25]),
                "price": self.choice([{"value": 10.5}, {"value": 4}, 8.5]),
                "discount": self.choice([0, 1.5, {"value": 2}]),
                "taxes": self.some(
                    lambda: {"name": "VAT", "value": self.choice([1.125, 3])}, 2
                ),
                "total": self.choice([10.5, 21, -4.255]),
            }

        return {
            "id": self.choice(INVOICE_IDS),
            "document_number": self.choice(["FV-1", "", 0, "0"]),
            "number": 1,
            "date": self.choice(DATES),
            "created_at": self.choice(["", *DATES[:3]]),
            "state": self.choice(["paid", ""]),
            "status": "open",
            "total": self.choice([10.5, 21, 0]),
            "customer": {
                "id": self.choice([*CUSTOMER_IDS, "never"]),
                "name": "Ana",
                "identification": "900",
            },
            "seller": self.choice([{"name": "Sam"}, 629]),
            "warehouse": {"name": "North"},
            "items": self.some(make_item, 3),
            "payments": self.some(
                lambda: {
                    "name": self.choice(["Cash", " CASH", "Débito"]),
                    "value": 10.5,
                },
                2,
            ),
        }

    def records(self, factory) -> list[dict]:
        return [
            {
                "record_id": record_id,
                "run_id": f"r{self.randrange(30)}",
                "page": self.randint(1, 2),
                "pos": self.randrange(12),
                "fetched_at": self.time(),
                "doc": self.text(self.spoil(factory(), self.choice([0, 0.05, 0.15]))),
            }
            for record_id in self.sample(range(-50, 950), 400)
        ]

    def body(self, factory) -> str | None:
        results = [
            self.spoil(factory(), 0.03)
            for _ in range(self.choice([0, 1, 2, 3, 4, 4, 5, 5, 6, 6]))
        ]
        page = {
            "pagination": self.spoil({"total_results": self.randint(0, 20)}, 0.15),
            "results": results,
        }
        if self.random() < 0.1:
            page = self.choice(
                [
                    {"results": self.choice(EDGE_CASE_VALUES)},
                    {"results": results},
                    {},
                    [],
                    None,
                ]
            )
        return None if self.random() < 0.02 else self.text(page)

    def fetch_log(self) -> list[dict]:
        rows = []
        factories = {
            "customers": self.customer,
            "products": self.product,
            "invoices": self.invoice,
        }
        status_sequences = [
            [200],
            [429, 200],
            [200, 200],
            [429] * 5 + [200],
            [429] * 6 + [200],
            [500, 200],
            [429, 200, 429],
        ]
        for run, entity, page in (
            (r, e, p) for r in range(14) for e in factories for p in range(1, 6)
        ):
            for attempt, status in enumerate(
                self.choices(status_sequences, [14, 3, 2, 1, 1, 1, 1])[0], 1
            ):
                fetched_at = timestamp_at(
                    86400
                    - 3000
                    + run // 2 * 1500
                    + 120 * self.randrange(11)
                    + self.choice([0, 0, 1e-6])
                )
                row = {
                    "run_id": f"s{run}",
                    "entity": entity,
                    "page": page,
                    "attempt": attempt,
                    "status": status,
                }
                row |= {
                    "body": self.body(factories[entity]) if status != 500 else "",
                    "fetched_at": fetched_at,
                }
                rows += [row] * self.choices([0, 1, 2], [1, 20, 4])[0]
        return self.sample(rows, len(rows))

    def payment_responses(self) -> list[dict]:
        return [
            {
                "response_id": response_id,
                "fetched_at": self.time(),
                "status": status,
                "body": self.body(self.invoice),
            }
            for response_id, status in enumerate(
                self.choices([200, 503], [9, 1], k=120)
            )
        ]

    def staged_customer(self) -> dict:
        return {
            "customer_id": self.choice(
                [*CUSTOMER_IDS[10:], "c1", *(f"k{n}" for n in range(40))]
            ),
            "customer_identification": self.maybe(
                [f"9-{self.randrange(150)}", f"9{self.randrange(150)}", "", "n/a"]
            ),
            "customer_name": self.choice(
                ["Ana Paz", "", "Benito Camargo", "BENITO  Camrgo"]
            ),
            "customer_active": True,
            "customer_vat_responsible": False,
            "customer_address": self.maybe(["Street 1", "Street 2"]),
            "customer_city_name": self.maybe(["A", "a", "É"]),
            "customer_state_name": self.maybe(["B", "\xa0", "😀"]),
            "customer_phone_number": self.maybe(["000", f"(9) {self.randrange(150)}"]),
            "customer_email": self.maybe(
                [f"{prefix}{self.randrange(150)}@example.com" for prefix in (" U", "u")]
            ),
            "loaded_at": self.choice(LOAD_TIMES[:2]),
        }

    def landings(self, fetch_log: list[dict]) -> list[dict]:
        """Generate zero to two landing records per fetch log row, some of them months early or late."""
        timestamps = [
            timestamp_at(days * 86400) for days in (-200, -200, -200, -31, 100)
        ]
        landings = [
            row | {"landed_at": self.choice(timestamps)}
            for row in fetch_log
            for _ in range(self.choice([0, 1, 1, 2]))
        ]
        return [
            landing | {"landing_id": landing_id}
            for landing_id, landing in enumerate(landings)
        ]

    def counter_account(self, account_id: int) -> dict:
        identification = self.choice([None, "1", "2", "3"])
        return self.staged_customer() | {
            "account_id": account_id,
            "checked_identification": identification,
            "opened_at": self.time(),
        }

    def staged_product(self) -> dict:
        return {
            "product_id": self.choice(PRODUCT_IDS[10:]),
            "product_code": self.maybe(CODES[2:]),
            "product_name": self.maybe(NAMES),
            "product_price": self.maybe([0.0, -0.0, 10.5]),
            "product_cost": 0.0,
            "product_stock": self.maybe([0, 7]),
            "category_name": self.maybe(["Tools", "Pipes"]),
            "tax_classification": self.maybe(["Taxed", "Exempt"]),
            "brand": self.maybe(["Ñ", "Z"]),
            "warehouse_count": 1,
            "loaded_at": self.choice(LOAD_TIMES[:3]),
        }

    def staged_invoices(self) -> list[dict]:
        rows = []
        for load_index in range(260):
            header = {
                "invoice_number": self.maybe(
                    [*NUMBERS, *(f"ND-{n}" for n in range(100, 200))]
                ),
                "invoice_date": self.maybe(DATES + DATES[3:9] * 4),
                "created_date": self.maybe(DATES[:2]),
                "customer_id": self.maybe([*CUSTOMER_IDS, *["c1"] * 20]),
                "seller_name": self.maybe(["Sam", "sam"]),
                "warehouse_name": self.maybe(["North", "South"]),
                "reference_number": self.choice(
                    [None, "elsewhere", f"ND-{self.randrange(100, 200)}"]
                ),
                "document_type": self.maybe(["invoice", "invoice", "credit_note"]),
                "loaded_at": self.choices(LOAD_TIMES, [20, 20, 1, 1])[0],
            }
            invoice_id = self.choice(
                [*INVOICE_IDS[20:], *(f"s{n}" for n in range(150)), *[None] * 12]
            )
            for line_index in range(self.choice([1, 1, 1, 2, 3, 6])):
                line = {
                    "invoice_id": (
                        f"lost-{load_index}-{line_index}"
                        if invoice_id is None
                        else invoice_id
                    ),
                    "item_id": self.maybe(["a", "b", "0"]),
                    "product_id": self.maybe(CODES + CODES[:1] * 6),
                    "item_quantity": self.maybe([1.0] * 8 + [2.5, -1.0, 0.0, -0.0]),
                    "item_price": self.choice(
                        [0.0, 0.004, 1.0, 3.0, 3.0, 3.01, 9.0, 9.01, 30.0]
                    ),
                    "item_total": self.maybe(
                        [10.0] * 8 + [-10.0, 0.125, 0.0, 1e9 + 0.01]
                    ),
                    "item_tax": self.choice([0.0, 1.9]),
                    "item_discount": self.maybe([0.0, 0.1]),
                    **self.choice([{"notes": "x"}, {"status": "x"}]),
                }
                rows += [header | line] * self.choice([1, 1, 1, 2])
        return self.sample(rows, len(rows))


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _TableGenerator(seed)
    tables = {
        "fetch_log": generator.fetch_log(),
        "payment_responses": generator.payment_responses(),
        "customer_records": generator.records(generator.customer),
        "product_records": generator.records(generator.product),
        "invoice_records": generator.records(generator.invoice),
        "stg_customers": [generator.staged_customer() for _ in range(90)],
        "stg_products": [generator.staged_product() for _ in range(30)],
        "stg_invoices": generator.staged_invoices(),
    }
    return tables | {
        "fetch_landings": generator.landings(tables["fetch_log"]),
        "customer_accounts": [
            generator.counter_account(account_id) for account_id in range(60)
        ],
    }

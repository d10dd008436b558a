"""Random test tables with nulls, duplicates, ties, boundary dates and skewed keys.

All names, serial numbers and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

SERIALS = ["000000000000"] * 6 + [f"AAB{number:09d}" for number in range(12)]
RAW_SERIALS = [
    *SERIALS,
    *(
        None,
        "",
        " ",
        "used AAB000000001",
        "AAB000000002 USED",
        "US ED",
        "AAB-000000003",
        "DEMO-AAB000000004",
    ),
    *(
        "AB-CD",
        "-",
        "AAB000000005-1-2",
        "*AAB000000006*",
        "aab00000000é",
        "AAB00000007",
        "AAAB000000008",
    ),
    *(
        "AAB00000000X",
        "AAB000000009\n",
        "00000000000",
        "0000000000000",
        "2D" * 10,
        "FF" * 12,
        "41" * 10 + "4",
    ),
    *(
        text.encode().hex()
        for text in ("AAB000000010", "aab-000.000 011x", "AAB00000001\n")
    ),
]
DEVICE_ID_HEX_VALUES = [
    *(
        serial.encode().hex()
        for serial in [
            *SERIALS,
            "aab000000001",
            "ZZZ000000000",
            "AAB00000001\n",
            "é" * 12,
        ]
    ),
    *(b"ZZZ000000000".hex().upper(), None, "", "414", "zz", "ff" * 12),
]
FRANCHISES = ["F1", "F1", "F1", "f1", "F2"]
GUIDS = ["g0"] * 10 + [f"g{number}" for number in range(30)]
PRICES = [
    None,
    *map(Decimal, ("0", "-5.50", "5.50", "19.99", "1642", "9999999999999999.99")),
]
DELETE_FLAGS = [0] * 14 + [1, None]
ITEMS = ["EEMS343H", "A", "A", "A", "B", "C", "D"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for every source table, enforcing only the key and non-null constraints that jobs rely on."""
    rng = random.Random(seed)

    def random_timestamp(first_year: int = 2011) -> datetime:
        start = datetime(
            rng.randint(first_year, 2023), rng.choice([1, 1, 3, 4, 5, 6, 7, 11]), 1
        )
        days = rng.choice(
            [0, 0, 0, 1, -1, 13, 14, -89, -90, -179, -180, -269, -270, -359, -360]
        )
        return start + timedelta(
            days=days, microseconds=rng.choice([0, 0, 1, -1, 9_000_000_000])
        )

    def generate_rows(count: int, **column_specs: Any) -> list[dict[str, Any]]:
        """Generate rows, sampling each column from a sequence or computing it from the row index."""
        return [
            {
                name: spec(i) if callable(spec) else rng.choice(spec)
                for name, spec in column_specs.items()
            }
            for i in range(count)
        ]

    def add_duplicates(rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
        duplicated_rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 5),
            *[rows[0]] * (len(rows) // 2),
        ]
        return rng.sample(duplicated_rows, len(duplicated_rows))

    def assign_ids(id_column: str, rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
        return [
            {**row, id_column: row_id}
            for row_id, row in enumerate(rng.sample(rows, len(rows)), start=-5)
        ]

    def get_franchise_key(row_index: int) -> str:
        return ("F1", "f1", "F2")[row_index % 3]

    def random_update_time(_: int) -> str | None:
        edge_cases = [
            None,
            "",
            "pending",
            "2021-02-30",
            "2021-2-3 10:00",
            "0000-01-01",
            "03/04/2021",
            "9999-12-31",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.1
            else str(random_timestamp(2020))
        )

    names = [
        None,
        "Ada",
        "Ada",
        "CASH",
        "walk-in cash",
        "Walker",
        " WALK CASH",
        "Søren",
    ]
    ledger = generate_rows(
        700,
        bpn=FRANCHISES,
        guid=GUIDS,
        partyid=[None, None, -4, 2**62, *[7] * 20, *range(40)],
        shopguid=[None, "s1", "s1", "s2", "S1"],
        shoppartyid=[None, *[900] * 8, *range(901, 912)],
        completedate=lambda _: random_timestamp(),
        callday=[None, 0, 1, 1, 1, 5, 5, 6],
        country=[None, "Canada", "U.S."],
        linetype=["SALE"] * 6 + ["TRADEIN", "sale"],
        item_sku=ITEMS,
        family=[None, "TS", "PT", "HT", "ES", "DI", "DI", "DI", "ht", "AP"],
        major=[None, "", "PF", "PF", "SF", "pf", "a.`", "%41'"],
        item_price=PRICES,
        base_model=[None] * 7 + ["ZEUS", "SOLUS", "solus", ""],
        tier=[None, 1, 3, 3, 9],
        serialnumber_adj=[None] * 6
        + ["", "ZZZ00000000", "ZZZ000000001", "AAB00000000X", *SERIALS],
    )
    devices = [row for row in ledger if row["base_model"]]
    ledger += [
        {**row, "linetype": "TRADEIN", "serialnumber_adj": rng.choice(SERIALS)}
        for row in devices[::2]
    ]
    ledger += [
        {**devices[0], "partyid": 7, "shoppartyid": 900, "serialnumber_adj": SERIALS[0]}
    ] * 60
    ledger = [
        {
            **row,
            "loaddate": row["completedate"].date()
            + timedelta(days=rng.choice([0, 1, 1, 40, 900])),
        }
        for row in ledger
    ]
    status_log = generate_rows(
        400,
        deviceid=DEVICE_ID_HEX_VALUES,
        bundlenumber=[
            None,
            "",
            "BETA",
            " 21.2",
            "21,4",
            "14.4",
            "19.4",
            "20.2.1",
            "20.4",
            "21.2",
            "22.41",
            "23.2",
        ],
        bundleupdatedate=random_update_time,
        recordcreateddate=lambda _: random_timestamp(2020),
        market=[None, "US"],
        firsttimeactivateddate=[None, date(2019, 1, 1)],
        **dict.fromkeys(
            ("dealerid", "bundledid", "licenserecordid", "lastupgradefree"),
            [None, 0, 1],
        ),
        **dict.fromkeys(
            ("platformtype", "bpnumber", "subscribedstatus", "bundleupdatedby"),
            [None, "a", "B", "é"],
        ),
        serialnumber=[None, "case-1", "case-2"],
    )
    status_log += [
        {**row, "subscribedstatus": "A", "market": rng.choice([None, "US"])}
        for row in status_log[::3]
    ]
    tables_to_duplicate = {
        "order_headers": generate_rows(
            180,
            clientguid=lambda i: f"o{i // 3}",
            client_key=get_franchise_key,
            custidclientguid=[None, "G1", *GUIDS],
            completedate=lambda i: None if i % 17 == 5 else random_timestamp(2023),
            orderstatus=[10] * 12 + [3, None],
            ordertypeid=[4] * 12 + [1, None],
            isdeleted=DELETE_FLAGS,
            syncdate=lambda _: random_timestamp(2023),
        ),
        "order_lines": generate_rows(
            600,
            clientguid=lambda i: f"l{i // 3}",
            client_key=get_franchise_key,
            orderidclientguid=[None, *["o0"] * 25, *(f"o{i}" for i in range(64))],
            partnumber=[None, "a", *ITEMS, *ITEMS],
            serialnumber=RAW_SERIALS,
            quantity=[1] * 12 + [None, 0, -1, 2**31 - 1],
            listprice=PRICES[:-1],
            miscallowance=PRICES,
            isdeleted=DELETE_FLAGS,
        ),
        "order_line_types": generate_rows(
            900,
            orderdetailid=[f"l{i}" for i in range(200)],
            client_key=get_franchise_key,
            linetypeid=[1, 1, 1, 1, 6, 6, 2, None],
            isdeleted=DELETE_FLAGS,
        ),
        "accounts": generate_rows(
            84,
            clientguid=lambda i: f"g{i // 3}",
            client_key=get_franchise_key,
            custtypeid=[3, 4, 4, 4, 9, None],
            positiontypeid=[157, 1, None],
            shopref=lambda i: rng.choice([None, f"g{i // 3}", *rng.sample(GUIDS, 8)]),
            shoptype=[None, "", "Body"],
            birthdate=[
                None,
                "",
                "-",
                "?",
                "2005-05-01",
                "1922-06-01 00:00",
                "19800101",
                "9999999999",
                "1990-00-00",
            ],
            callday=[None, 1, 6],
            name1=names,
            name2=[None, *names],
            addr_isdeleted=DELETE_FLAGS,
            isdeleted=DELETE_FLAGS,
        ),
        "item_catalog": generate_rows(
            14,
            item=ITEMS,
            line=[None, "", "D", "DIPF", "DIPF07", "htwr0123"],
            curr_item_price=PRICES,
            base_model=[None, "ZEUS"],
            tier=[None, 1],
        ),
        "franchises": generate_rows(
            4, client_key=["F1", "F2"], company=[None, "100", "130", "387", "0100"]
        ),
        "party_links": generate_rows(
            90,
            clientguid=[*GUIDS, "gx"],
            clientkey=FRANCHISES,
            partyid=[None, *range(-3, 50)],
        ),
        "purchase_export": generate_rows(
            150,
            user_id=[
                None,
                "",
                "F1-g0 ",
                *(f"{key}-{guid}" for key in ("F1", "F2") for guid in GUIDS),
            ],
            timestamp_ms=[
                *(
                    None,
                    0,
                    -1,
                    2**63 - 1,
                    -62135596800000,
                    -62135596800001,
                    253402300799999,
                    253402300800000,
                ),
                *(
                    1293839999999,
                    1293840000000,
                    1325376000000,
                    1686768240,
                    1686768240000,
                ),
            ],
        ),
        "serial_guesses": generate_rows(
            250, idx=range(-20, 900), serialnumber_guess=[None, "", " x", "é", *SERIALS]
        ),
        "opportunities": generate_rows(
            60,
            opportunityid=range(50),
            platform=[
                None,
                "",
                "eems348",
                "EEMS348 ",
                "verus/Zeus",
                "Kit p1000",
                "modis (was TRITON)",
            ],
            cartridgeelectronicserialnumber=DEVICE_ID_HEX_VALUES,
            upgradedate=[None, date(2021, 12, 31), date(2022, 1, 1), date(2030, 1, 1)],
            customerphone=[None, "", "555-01-00", "555–0100"],
        ),
    }
    return {
        "order_ledger": assign_ids("idx", ledger),
        "device_status_log": assign_ids("recordid", status_log),
        **{name: add_duplicates(rows) for name, rows in tables_to_duplicate.items()},
        "opportunity_upgrades": add_duplicates(
            generate_rows(
                200,
                opportunityid=range(60),
                upgradedate=lambda _: rng.choice(
                    [None, date.min, date.max, *[random_timestamp().date()] * 20]
                ),
            )
        ),
    }

"""Test delivery builders and data. All rows here, including the corrupt ones, are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ALL_DATASETS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
LATE_RUN = date(2026, 2, 7)


def arrow_table(
    column_types: Mapping[str, str], records: Sequence[Mapping]
) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def write_delivery(
    folder: Path, records: Mapping[str, Sequence[Mapping]], on_top_of: str | None = None
) -> str:
    """Write each dataset's ``records`` as Parquet, preceded by its rows from the ``on_top_of`` delivery if given."""
    folder.mkdir(exist_ok=True)
    for dataset in ALL_DATASETS:
        table = arrow_table(dataset.raw_types, records.get(dataset.name, []))
        if on_top_of:
            table = pa.concat_tables(
                [
                    pq.read_table(f"{on_top_of}/{dataset.name}.parquet").cast(
                        table.schema
                    ),
                    table,
                ]
            )
        pq.write_table(table, folder / f"{dataset.name}.parquet")
    return str(folder)


def fund(code, **overrides):
    return {
        "amfi_code": code,
        "fund_house": "Testhouse",
        "scheme_name": f"Scheme {code}",
        **overrides,
    }


def price(code, day, nav):
    return {"amfi_code": code, "date": day, "nav": nav}


def transaction(investor_id, day, code, transaction_type, amount, **overrides):
    columns = (
        "investor_id",
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
    )
    return (
        dict(
            zip(
                columns, (investor_id, day, code, transaction_type, amount), strict=True
            )
        )
        | overrides
    )


def holding(code, day, symbol, weight, **overrides):
    return {
        "amfi_code": code,
        "portfolio_date": day,
        "stock_symbol": symbol,
        "weight_pct": weight,
        **overrides,
    }


def payload(scheme_name, *prices):
    return json.dumps(
        {
            "meta": {"scheme_name": scheme_name},
            "data": [{"date": day, "nav": nav} for day, nav in prices],
        }
    )


def reply(code, body, attempt=1, run=LATE_RUN, status=200, elapsed_ms=100):
    return {
        "scheme_code": code,
        "run_date": run,
        "attempt": attempt,
        "fetched_at": datetime(run.year, run.month, run.day, attempt, tzinfo=UTC),
        "elapsed_ms": elapsed_ms,
        "http_status": status,
        "body": body,
    }


INVALID_DATES = (
    "2024-1-05",
    "2024-01-5 ",
    "2023-02-29",
    " 2024-01-05",
    "20240105",
    "2024",
    "",
    "NA",
    None,
)
INVALID_PRICES = (0.0, -1.0, nan, inf, -inf, None)

EDGE_CASE_ROWS = {
    "fund_master": [
        fund(
            1,
            category="Equity",
            benchmark="Short",
            expense_ratio_pct=-0.5,
            fund_manager=' a,"b"\r\nc\\\rd\n',
        ),
        fund(
            2,
            category="Equity",
            benchmark="Flat",
            expense_ratio_pct=1.0,
            launch_date="2001-02-30",
            plan="",
        ),
        fund(
            3,
            category="equity",
            sub_category="Tied",
            expense_ratio_pct=-inf,
            scheme_name="\N{ROCKET}" * 40,
        ),
        fund(
            4,
            sub_category="Tied",
            expense_ratio_pct=nan,
            risk_category="NA",
            scheme_name="Scheme 1",
        ),
        fund(
            5, sub_category="Tied", scheme_name="#5", launch_date="1999-12-31T23:59:59"
        ),
    ],
    "nav_history": [
        *[
            price(1, day, nav)
            for day, nav in [
                ("2021-02-27", 8.0),
                ("2023-02-28", 9.0),
                ("2024-01-05", 10.0),
            ]
        ],
        *[
            price(1, day, nav)
            for day, nav in [
                ("2024-01-05T09:00", 10.0),
                ("2024-01-09", 12.5),
                ("2024-02-29", 10.0),
            ]
        ],
        *[price(1, "2024-01-10", nav) for nav in (13.0, 13.0, 14.0)],
        *[price(1, day, 11.0) for day in INVALID_DATES],
        *[price(1, "2024-01-09", nav) for nav in INVALID_PRICES],
        *[price(2, f"2024-01-{day:02}", 5.0) for day in range(1, 12)],
        *[price(3, "2024-01-30", 1.0001), price(3, "2024-01-31", 1.0002)],
        *[
            price(4, "2024-01-05", 7.0),
            price(5, "2024-01-05", 7.0),
            price(5, "2024-01-05", 8.0),
        ],
        *[
            price(6, f"2024-01-{day:02}", nav)
            for day, nav in enumerate([4.0, 2.0, 4.0, 2.0, 40.0, 20.0], start=4)
        ],
        price(None, "2024-01-05", 1.0),
    ],
    "investor_transactions": [
        transaction(
            "a", "2024-01-05", 1, " sip ", 100.005, state="", kyc_status="VERIFIED\n"
        ),
        transaction(
            "a", "2024-01-05", 1, "SIP", 100.0, city="x\ny", annual_income_lakh=inf
        ),
        transaction(
            "a",
            "2024-01-09",
            1,
            f"{NO_BREAK_SPACE}REDEMPTION\t",
            500.0,
            state="NA",
            kyc_status="maybe",
        ),
        transaction(
            "a", "2024-01-20", 1, "Lumpsum\N{IDEOGRAPHIC SPACE}", 750.0, state=""
        ),
        transaction("a", "2024-02-29", 1, "Redemption", 100.0, state="null"),
        transaction("a", "2024-03-01", 1, "SIP", 0.01, state="Half"),
        transaction("", "2024-01-06", 2, "SIP", 0.02, state="Half", gender=""),
        transaction("NA", "2010-01-01", 999, "SIP", 3e9, age_group="99+"),
        *[
            transaction("b", "2024-01-05", 4, txn_type, 70.0)
            for txn_type in ("Lumpsum", "Redemption", "S IP", "", None)
        ],
        *[transaction("c", day, 1, "SIP", 1.0) for day in INVALID_DATES],
        *[
            transaction("d", "2024-01-05", 1, "SIP", amount)
            for amount in INVALID_PRICES
        ],
        *[
            transaction(None, "2024-01-05", 1, "SIP", 1.0),
            transaction("e", "2024-01-05", None, "SIP", 1.0),
            {},
        ],
    ],
    "scheme_performance": [
        {
            "amfi_code": 1,
            "return_1yr_pct": " 1e1 ",
            "return_3yr_pct": "1e999",
            "alpha": inf,
            "beta": 0.5,
        },
        {
            "amfi_code": 2,
            "return_1yr_pct": "1.5d",
            "return_3yr_pct": "-.5",
            "alpha": 1.5,
            "beta": -inf,
        },
        {
            "amfi_code": 3,
            "return_3yr_pct": "+7.",
            "aum_crore": nan,
            "expense_ratio_pct": 2.51,
            "alpha": 1.0,
        },
        {
            "amfi_code": 4,
            "return_3yr_pct": "7",
            "expense_ratio_pct": 0.1,
            "category": "Level",
            "risk_grade": "low",
        },
        {
            "amfi_code": 7,
            "return_3yr_pct": "7",
            "expense_ratio_pct": 2.5,
            "category": "Level",
            "aum_crore": 9e9,
        },
        {
            "amfi_code": 8,
            "return_3yr_pct": "7",
            "expense_ratio_pct": 1.0,
            "category": "Level",
            "sharpe_ratio": 0.0,
        },
        {
            "amfi_code": 9,
            "return_5yr_pct": "0x10",
            "morningstar_rating": 128,
            "sharpe_ratio": -1e39,
        },
    ],
    "portfolio_holdings": [
        *[
            holding(1, "2024-03-31", "X", 10.0),
            holding(1, "2024-03-31", "Y", 5.0, sector="Others"),
        ],
        *[
            holding(1, "2024-06-30", "Y", -2.5),
            holding(1, "2024-06-30", "Z", nan, sector="Unweighed"),
        ],
        *[
            holding(1, "2024-09-30", "X", 4.0),
            holding(1, "2024-09-30", "X", 4.0),
            holding(1, "2024-09-30", "Y", -1.0),
        ],
        *[
            holding(2, "2024-09-30", "X", inf),
            holding(2, "2024-09-30", "Y", 3.0),
            holding(2, "2024-09-30", "", 1.0),
        ],
        *[
            holding(3, "2024-09-30", "x", 1.0),
            holding(3, "2024-12-31", None, 1.0),
            holding(3, "soon", "X", 1.0),
        ],
    ],
    "aum_by_fund_house": [
        {
            "date": "2024-03-31",
            "fund_house": "Testhouse",
            "aum_crore": 5.0,
            "num_schemes": 40000,
        },
        {
            "date": "2024-09-30",
            "fund_house": "Testhouse",
            "aum_crore": nan,
            "num_schemes": 2,
        },
        {"date": "2024-09-30", "fund_house": "Testhouse", "num_schemes": 3},
    ],
    "benchmark_indices": [
        *[
            {"index_name": "Flat", "date": f"2024-01-{day:02}", "close_value": 100.0}
            for day in range(1, 9)
        ],
        *[
            {"index_name": "Short", "date": "2021-01-01", "close_value": close}
            for close in (1.0, 2.0)
        ],
        *[
            {
                "index_name": "Short",
                "date": f"2021-0{month}-04",
                "close_value": 3.0 * month,
            }
            for month in (1, 3)
        ],
        *[
            {"index_name": "Blank", "date": f"2024-01-0{day}", "close_value": 0.0}
            for day in (1, 3)
        ],
    ],
    "monthly_sip_inflows": [
        {"month": "2017-1", "sip_inflow_crore": 1.0},
        {"month": "2017-01", "sip_inflow_crore": 2.0},
        {"month": "2017-2", "sip_inflow_crore": 0.0},
        {"month": "2017-03", "sip_inflow_crore": inf},
        {"month": "2017-04-01", "sip_inflow_crore": 3.0},
    ],
    "category_inflows": [
        *[
            {"month": "2016-5", "category": "", "net_inflow_crore": value}
            for value in (-1.0, -1.0, nan)
        ],
        *[
            {"month": month, "category": "Late"}
            for month in ("2016-0", "2016-13", "2016-05 ", "16-05")
        ],
    ],
    "industry_folio_count": [
        {"month": "2016-7", "total_folios_crore": nan},
        {"month": "July"},
    ],
    "nav_requests": [
        {"scheme_code": code, "expected_name": " ÉLAN  fund" * (code % 3)}
        for code in range(1, 12)
    ],
    "nav_replies": [
        reply(1, payload("Old", ("09-01-2024", "99")), run=date(2026, 1, 31)),
        reply(1, payload("Slow", ("05-01-2024", "1")), elapsed_ms=20001),
        reply(
            1,
            payload(
                "\tFund élan ",
                ("09-01-2024", 12.5),
                ("05-01-2024", "1e1"),
                ("29-02-2024", "11"),
            ),
            attempt=2,
        ),
        reply(
            2,
            payload(
                None,
                ("01-02-2024", 1),
                ("01-02-2024", 2),
                ("1-02-2024", "3"),
                ("", "1,5"),
                (None, None),
            ),
        ),
        reply(3, payload("Trailing", ("01-02-2024", "1")) + " junk"),
        reply(3, "[" + payload("Listed", ("01-02-2024", "1")) + "]", attempt=2),
        reply(
            3, payload("Élan, fund", ("01-02-2024", "0")), attempt=3, elapsed_ms=40000
        ),
        *[
            reply(4, '{"data": {"date": "01-02-2024"}}'),
            reply(4, payload("Later", ("01-02-2024", "1")), attempt=2),
        ],
        *[
            reply(5, "null"),
            reply(5, "{'data': []}", attempt=2),
            reply(5, "", attempt=3),
        ],
        reply(
            6,
            '{"meta": [], "data": [7, null, {"nav": true}, {"date": "31-04-2024", "nav": "2"}]}',
        ),
        *[
            reply(7, payload("Refused", ("01-02-2024", "1")), status=400),
            reply(7, None, attempt=2, status=None),
        ],
        *[
            reply(
                8,
                f" \n{payload('a' + chr(10) + 'b', ('01-02-2024', 'Infinity'))}\n",
                status=304,
            )
        ]
        * 2,
        reply(
            9, payload("Kept from before", ("01-02-2024", "4")), run=date(2026, 1, 31)
        ),
        *[
            reply(10, "{} {}"),
            reply(10, '{},"x":1', attempt=2),
            reply(10, '"text"', attempt=3),
        ],
        reply(12, payload("Unrequested", ("01-02-2024", "1"))),
    ],
}

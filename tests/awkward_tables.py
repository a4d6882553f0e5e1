"""Edge-case test data for every table. All rows here, including malformed ones, are synthetic."""

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.inventory.queries import TABLES

FILES_PER_TABLE = 3
_NEW_ID_BASE = 9_000_000_000
# This local time does not exist in New York: it falls in the daylight saving time gap.
_DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 250_000)

_FLIGHT_LINES = (
    "date,delay,distance,origin,destination",
    "\ufeffdate,delay,distance,origin,destination",
    "date,delay,distance,origin,destination ",
    "",
    ",,,",
    ",,,,",
    "01011040,3,776",
    "01011040,3,776,ATL",
    "01011040,,776,ATL,ZEU",
    "01011040,-0,000000776,ATL,ZEU",
    "01011040,3\n,776,QNO,ZEU",
    "01011040,3,776,QNO,ZEU\n",
    "01011040,3,776,QNO,ZEU\r\n",
    "01011040,+3,776,atl,ZEU",
    "01011040,1234567890,776, ATL,ZEU",
    "01011040,-999999999,-776,QNO,ZEU",
    "0101104٠,٣,776,QNÖ,ZEU",
    '01011040,3,776,"ATL,GA",ZEU',
)
_TITLES = (
    "PySpark",
    "SPARK and SQL interviews",
    "ANÁLISIS de datos",
    "ana\u0301lisis",
    "Inter-view",
    "Interviewing\r\nwith\rline\nbreaks\n",
    '"Spark", said \\"she\\" \\',
    '""',
    '"',
    "  interview  ",
    "",
    " ",
    "\ufeffspark 🔥",
    "#spark\tnull\x00",
    None,
)
_RATINGS = (
    5.0,
    4.35,
    4.25,
    4.26,
    4.34,
    4.949999999999999,
    0.0,
    -1.0,
    nan,
    inf,
    -inf,
    None,
)
_CREATED_TIMESTAMPS = (
    datetime(2018, 1, 1),
    datetime(2018, 1, 1, 0, 0, 0, 1),
    _DST_GAP_TIMESTAMP,
    None,
)
_MONTHS = "201301|201312|201312 |201300|20131|2013|201305x|abcd05||+20105".split("|")
_AMOUNTS = (1.005, 2.675, -0.005, 0.0049999, 1e12 + 0.01, -0.0, nan, inf, -inf, None)
_CHARGES = (
    "1f",
    "0x1p3",
    "NaN",
    "Infinity",
    ".5",
    "5.",
    "+1e-2",
    "1e",
    "\t7",
    "7\n",
    "٣",
    "",
)
_GENE_CALLS = (
    "RXV1*01",
    "RXV1,RXV2*01",
    "RXV1",
    " RXV1*02",
    "*01",
    ",RXV1",
    "",
    "😀*01",
    "\uffff",
    None,
)


def _edge_case_overrides() -> dict[str, list[dict]]:
    """Return the column overrides to apply to sampled rows, keyed by table name."""
    choice = random.Random(7).choice
    ids = range(_NEW_ID_BASE, _NEW_ID_BASE + 12)
    non_finite = (nan, inf, -inf, None)
    cohort_defaults = {"contract": "Month-to-month", "churn": "Yes"}
    return {
        "flight_lines": [
            {"line_pos": _NEW_ID_BASE + 7**i, "line": line}
            for i, line in enumerate(_FLIGHT_LINES)
        ],
        "courses": [
            {
                "id": choice(ids),
                "title": choice(_TITLES),
                "rating": choice(_RATINGS),
                "created": choice(_CREATED_TIMESTAMPS),
                "instructors_id": choice([*ids, None]),
            }
            for _ in range(150)
        ]
        + [
            {
                "id": 1,
                "title": "interview",
                "rating": 4.3,
                "created": _DST_GAP_TIMESTAMP,
            }
        ]
        * 200,
        "instructors": [
            {
                "id": choice(ids[:8]),
                "display_name": choice(_TITLES),
                "job_title": choice(_TITLES),
            }
            for _ in range(30)
        ],
        "card_customers": [
            {
                "customer_id": customer_id,
                "segment": choice(["SME", "KAM ", "", None]),
                "currency": choice(["CZK", "CZK", "CZK ", None]),
            }
            for customer_id in ids
        ],
        "card_yearmonth": [
            {
                "customer_id": choice(ids),
                "year_month": choice(_MONTHS),
                "consumption": choice(_AMOUNTS),
            }
            for _ in range(120)
        ],
        "card_transactions": [
            {
                "transaction_id": _NEW_ID_BASE + i,
                "customer_id": choice([*ids, None]),
                "transacted_at": choice(
                    [datetime(2013, 1, 31, 23, 59, 59, 999_999), None]
                ),
                "amount": choice([2**31 - 1, 0, None]),
                "price": choice(_AMOUNTS),
            }
            for i in range(60)
        ],
        "health_indicators": [
            {
                "diabetes_012": choice([0.0, -0.0, 3.0, *non_finite]),
                "bmi": choice(non_finite),
                "age": choice([1.0, *non_finite]),
                "sex": choice([0.0, *non_finite]),
            }
            for _ in range(60)
        ],
        "churn_accounts": [
            cohort_defaults
            | {
                "customer_id": f"émile-{i}",
                "churn": choice(["Yes", "No", "No", "yes", None]),
                "gender": choice(["Female", "female", "😀", "\uffff", "", None]),
                "dependents": choice(["Yes", "yes", "YES", "Yes ", "a.b`c", "", None]),
                "internet_service": choice(["DSL", "no", "Fiber optic", None]),
                "tenure": choice([-3, 0, 1, 5, 12, 500, None]),
                "monthly_charges": choice([20.0, 0.0, -0.0, *non_finite]),
                "total_charges": choice(_CHARGES),
            }
            for i in range(150)
        ],
        "retail_lines": [
            {
                "invoice_no": choice(["", "C1", "A", "B", None]),
                "stock_code": choice(["", "😀", "\uffff", None]),
                "quantity": choice([2**31 - 1, 1, 1, 1, 0, -(2**31), None]),
                "invoice_date": choice(
                    [_DST_GAP_TIMESTAMP, datetime(2021, 3, 14, 15), None]
                ),
                "unit_price": choice([1e-6, 1e-6, 1e-6, 1e-6, 0.0, *non_finite]),
                "customer_id": choice([*ids, None]),
                "country": choice(["", "United Kingdom", "Åland", None]),
            }
            for _ in range(400)
        ],
        "gene_reads": [
            {
                "read_id": _NEW_ID_BASE + i,
                "sample_id": i % 3,
                "v_call": v,
                "j_call": j,
                "junction": "",
            }
            for i, (v, j) in enumerate((v, j) for v in _GENE_CALLS for j in _GENE_CALLS)
        ]
        * 2,
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, add their edge cases, shuffle the rows and write each as several files."""
    rng = random.Random(11)
    overrides = _edge_case_overrides()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        rows += [rng.choice(rows) | override for override in overrides.get(name, ())]
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write an empty Parquet file with the schema of each source table."""
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)

"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from clickforge.sources import inputs

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_START = datetime.datetime(2024, 7, 2)

BAD_DATES = [
    None,
    "",
    " 07-03 10:00",
    "07-03 10:00\n",
    "7-4 9:05",
    "13-03 10:00",
    "07-03 24:00",
]
BAD_DATES += ["07-00 10:00", "07-03 10:60", "０７-０３ 11:40", "07-03 10:00" * 90]
OUT_OF_RANGE_DATES = [
    "06-30 23:59",
    "08-03 00:00",
    "01-01 00:00",
    "02-31 12:25",
    "06-05 05:35",
]
_CHOICES = {
    "user_id": [7] * 14
    + [None] * 3
    + [2**63 - 1, -(2**63), 2**53, 2**53 + 1, *range(10, 30)],
    "product": [0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 10, 11, -1, 126, None],
    "campaign_id": [1, 10, 100, 32767, None],
    "webpage_id": [20, 3, -128, None],
    "product_category_id": [1, 2, 127, None],
    "user_group_id": [*range(14), -1, 99, None],
    "gender": ["Male", "Female"] * 3 + ["female", " Male", "Ｍale", "", None],
    "age_level": [0, 1, 6, -1, None],
    "user_depth": [1, 2, 3, 3, 3, None],
    "var_1": [0, 1, 0, 1, None],
}


def _generate_date(rng):
    if rng.random() < 0.15:
        return rng.choice(BAD_DATES + OUT_OF_RANGE_DATES)
    minute = rng.choice([0, 10, 11, 24, 25, 35, 36, 49, 50, 59])
    return f"07-{rng.randint(2, 7):02d} {rng.randrange(24):02d}:{minute:02d}"


def impressions(ids, seed=0):
    """Generate raw impressions with user skew, null values, rare keys and duplicate content."""
    rng, rows = random.Random(seed), []
    for row_id in ids:
        row = {name: rng.choice(values) for name, values in _CHOICES.items()}
        is_clicked = rng.random() < (0.6 if row["product"] == 1 else 0.15)
        row.update(
            date_text=_generate_date(rng),
            is_click=rng.choice([int(is_clicked)] * 9 + [None]),
        )
        case_selector = rng.random()
        if case_selector < 0.03:
            row = dict.fromkeys(row)
        elif case_selector < 0.08 and rows:
            row = dict(rows[-1])
        elif case_selector < 0.16:
            row["user_id"] = 1000 + rng.randrange(80)
        elif case_selector < 0.18:
            row["product"] = 20 + rng.randrange(30)
        rows.append({**row, "id": row_id})
    return rows


def write_table(path, table, rows):
    """Write ``rows`` as one Parquet file with the declared schema of ``table``."""
    schema = pa.schema(
        {name: _TYPES[data_type] for name, data_type in inputs.COLUMNS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, rows_by_table):
    """Write each table to ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        write_table(inputs.get_table_path(data_dir, table), table, rows)
    return str(data_dir)

"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from clickforge.sources import files

TRAIN = "train_impressions"
TEST = "test_impressions"
TEMPLATE = "submit_template"
FEED = "impression_feed"
LABEL_UPDATES = "label_updates"
CSV_LINES = "csv_lines"
EMBEDDINGS = "embeddings"

_IMPRESSION = {
    "id": "bigint",
    "date_text": "string",
    "user_id": "bigint",
    "product": "bigint",
    "campaign_id": "bigint",
    "webpage_id": "bigint",
    "product_category_id": "bigint",
    "user_group_id": "int",
    "gender": "string",
    "age_level": "int",
    "user_depth": "int",
    "var_1": "int",
}

COLUMNS = {
    TRAIN: {**_IMPRESSION, "is_click": "int"},
    TEST: _IMPRESSION,
    TEMPLATE: {"id": "bigint", "is_click": "double"},
    FEED: {**_IMPRESSION, "is_click": "int", "logged_at": "timestamp_ntz"},
    LABEL_UPDATES: {
        "update_id": "bigint",
        "id": "bigint",
        "is_click": "int",
        "reported_at": "timestamp_ntz",
    },
    CSV_LINES: {
        "line_id": "bigint",
        "file_kind": "string",
        "file_name": "string",
        "line_text": "string",
    },
    EMBEDDINGS: {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


class SchemaError(ValueError):
    """Raised when a stored table does not match its declared schema."""


def schema(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(schema(table)).parquet(get_table_path(data_dir, table))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read ``table`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(schema(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory; a glob pattern also matches a single file.
    return reader.parquet(get_table_path(data_dir, "{" + table + "}"))


def fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a hash that changes whenever a file in ``tables`` changes."""
    return files.fingerprint(
        spark, *(get_table_path(data_dir, table) for table in tables)
    )


def check_schema(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise :class:`SchemaError` if the column names or types differ from the declared schema."""
    expected = COLUMNS[table]
    actual = dict(spark.read.parquet(get_table_path(data_dir, table)).dtypes)
    mismatches = [
        f"{name}: expected {expected.get(name, 'no column')}, found {actual.get(name, 'no column')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaError(
            f"{table} does not match its schema. " + "; ".join(mismatches)
        )

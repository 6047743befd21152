"""Ad table configuration for the generic operators: columns, category codes, keys and seeds."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.clock import TimeParts
from clickforge.functions.keys import (
    Key,
    as_keys,
    cross_key,
    cross_pairs,
    cross_combinations,
    assign_cube,
)
from clickforge.functions.recode import recode
from clickforge.operators.folds import FOLD, with_folds
from clickforge.operators.rows import stack, with_time_features
from clickforge.sources import inputs

DATASET = "dataset"
ID = "id"
DATE = "date_text"
USER = "user_id"
PRODUCT = "product"
CAMPAIGN = "campaign_id"
PAGE = "webpage_id"
CATEGORY = "product_category_id"
LABEL = "is_click"

ROW_KEY = (DATASET, ID)
ATTRIBUTES = (
    USER,
    PRODUCT,
    CAMPAIGN,
    PAGE,
    CATEGORY,
    "user_group_id",
    "gender",
    "age_level",
    "user_depth",
    "var_1",
)
AD_COLUMNS = (PRODUCT, CAMPAIGN, PAGE)
VIEWER_COLUMNS = ("gender", "age_level", "user_depth")

# Profile codes. Groups 1-6 (male) and 7-12 (female) are each ordered by age; interleaving the two
# ranges makes the recoded value increase with age.
UNKNOWN = -1
GENDER_CODES = {"Female": 0, "Male": 1}
USER_GROUP_CODES = {
    0: 0,
    1: 1,
    2: 3,
    3: 5,
    4: 7,
    5: 9,
    6: 11,
    7: 2,
    8: 4,
    9: 6,
    10: 8,
    11: 10,
    12: 12,
}

# The log starts on day 2 of the month. Trailing rates are computed from day 3 through the last day.
ORIGIN_DAY = 2
SCORED_DAYS = (3, 7)
TRAILING_DAYS = 2

FOLDS = 5
ENCODING_SEED = 42
MODEL_SEED = 2021
ENCODING_FOLD = "encoding_fold"
MODEL_FOLD = "model_fold"


def _get_cube_name(key: Key) -> str | None:
    """Return the cube name for ``key``, or ``None`` if it includes the user column.

    User cardinality grows with the log, whereas the other attributes have few combinations.
    """
    if USER in key.columns:
        return None
    dimensions = {
        "ad" if name in (*AD_COLUMNS, CATEGORY) else "viewer" for name in key.columns
    }
    return " and ".join(sorted(dimensions))


def keys(*key_specs: Key | str) -> tuple[Key, ...]:
    """Build attribute keys and assign them to cubes small enough to broadcast."""
    return tuple(replace(key, cube=_get_cube_name(key)) for key in as_keys(key_specs))


PLACEMENT = cross_key(*AD_COLUMNS, name="product_campaign_webpage_id")
# The user group encodes both gender and age.
AUDIENCE = cross_key(
    "user_group_id", "user_depth", "var_1", name="gender_age_depth_var"
)

ENTITY_KEYS = keys(USER, *AD_COLUMNS)
ID_KEYS = keys(USER, *AD_COLUMNS, CATEGORY)
CATEGORY_KEYS = ID_KEYS + keys("gender", "user_group_id")
BASE_KEYS = CATEGORY_KEYS + keys("age_level", "user_depth", "var_1")
TARGET_KEYS = BASE_KEYS + keys(PLACEMENT, AUDIENCE)
CLOCK_KEYS = assign_cube("clock", ["day", "hour", "time_bin_7"])
TRIPLES = keys(*cross_combinations(AD_COLUMNS + VIEWER_COLUMNS, size=3))


def get_ad_viewer_crosses(legacy: bool = False) -> tuple[Key, ...]:
    """Cross each ad column with each viewer column; legacy mode ignores the viewer value."""
    return keys(*cross_pairs(AD_COLUMNS, VIEWER_COLUMNS, repeat_first=legacy))


def get_cross_keys(legacy: bool = False) -> tuple[Key, ...]:
    """Return the 19 crosses: pairs within and across ad and viewer columns, and four named ones."""
    return keys(
        *cross_combinations(AD_COLUMNS),
        *cross_combinations(VIEWER_COLUMNS),
        *get_ad_viewer_crosses(legacy),
        cross_key("user_depth", "var_1", name="depth_var"),
        cross_key("age_level", "var_1", name="age_var"),
        AUDIENCE,
        PLACEMENT,
    )


def get_count_encoding_keys(legacy: bool = False) -> tuple[Key, ...]:
    """Return the 32 keys used for count encoding."""
    return BASE_KEYS + CLOCK_KEYS + get_cross_keys(legacy)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test, recording the source in ``dataset``; test rows have no label."""
    return stack({"train": train_df, "test": test_df}, DATASET)


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw train and test tables."""
    return union_train_test(
        *(inputs.read(spark, data_dir, table) for table in (inputs.TRAIN, inputs.TEST))
    )


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training rows that have a non-null label."""
    return inputs.read(spark, data_dir, inputs.TRAIN).filter(F.col(LABEL).isNotNull())


def clean_profile_columns(
    df: DataFrame,
    gender_codes: Mapping[str, int] = GENDER_CODES,
    user_group_codes: Mapping[int, int] = USER_GROUP_CODES,
) -> DataFrame:
    """Encode gender, reorder user groups by age and fill unknown profile values with a sentinel."""
    recoded_cols = {
        "gender": recode(F.col("gender"), gender_codes, UNKNOWN),
        "user_group_id": recode(F.col("user_group_id"), user_group_codes, UNKNOWN),
    }
    return df.withColumns(recoded_cols).fillna(UNKNOWN, ["age_level", "user_depth"])


def timed(
    df: DataFrame, origin_day: int = ORIGIN_DAY, legacy: bool = False
) -> DataFrame:
    """Add time features parsed from the date string; legacy mode derives flags from the hour."""
    time_parts = TimeParts.of_text(F.col(DATE))
    return with_time_features(
        df, time_parts, origin_day, flags_from="hour" if legacy else "minute"
    )


def with_encoding_folds(df: DataFrame, fold_col: str = FOLD) -> DataFrame:
    """Add fold assignments for target encoding."""
    return with_folds(df, LABEL, FOLDS, {fold_col: ENCODING_SEED})


def with_model_folds(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add fold assignments for model cross-validation."""
    return with_folds(df, LABEL, num_folds, {FOLD: MODEL_SEED})


def with_both_folds(df: DataFrame) -> DataFrame:
    """Add the ``encoding_fold`` and ``model_fold`` columns."""
    return with_folds(
        df, LABEL, FOLDS, {ENCODING_FOLD: ENCODING_SEED, MODEL_FOLD: MODEL_SEED}
    )


def select_new_columns(
    result_df: DataFrame, input_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Select the row key, ``extra_cols`` and the ``result_df`` columns not in ``input_df``."""
    new_cols = [name for name in result_df.columns if name not in set(input_df.columns)]
    return result_df.select(
        *(name for name in ROW_KEY if name in input_df.columns), *extra_cols, *new_cols
    )

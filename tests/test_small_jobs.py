"""Test end-to-end job output and persisted tables against hand-computed results."""

from datetime import datetime

import pytest

from clickforge.plans import click_rates, preparation, statistics
from clickforge.sources import inputs
from clickforge.streaming.ingest import stream_label_join
from tests import awkward
from tests.support import column

_ = None
NOON = datetime(2024, 7, 7, 12)
EVENING = datetime(2024, 7, 7, 20)
TRAIN = [
    (1, "07-02 10:00", 1, 5, 10, 300, 1, 1, "Male", 1, 3, 0, 1),
    (2, "07-02 10:00", 1, 5, 10, 300, 1, 1, "Male", 1, 3, 0, 1),
    (3, "07-07 10:00", 1, 6, 10, 300, 1, 13, "male", 1, 1, 0, 0),
    (4, "yesterday", 2, _, 10, 300, 127, _, _, _, _, 1, _),
]
TEST = [
    (4, "07-07 09:00", 2, 6, 10, 300, 1, 7, "Female", 1, 2, 0),
    (5, "07-07 09:00", _, 5, 11, 300, 1, 7, "Female", 1, 2, 0),
]
TABLES = {
    inputs.TRAIN: TRAIN,
    inputs.TEST: TEST,
    inputs.TEMPLATE: [(5, 0), (6, 0), (7, 0)],
    inputs.FEED: [(*row, NOON) for row in (*TRAIN[1:], TRAIN[1])],
    inputs.LABEL_UPDATES: [
        (1, 2, 0, EVENING),
        (2, 2, 1, NOON),
        (2, 2, 1, NOON),
        (3, 3, _, NOON),
        (4, 9, 1, NOON),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    records_by_table = {
        name: [dict(zip(inputs.COLUMNS[name], row)) for row in rows]
        for name, rows in TABLES.items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("tiny"), records_by_table)


def content(df):
    return sorted(map(tuple, df.collect()))


def test_user_profiles(spark, tiny_dir):
    stat_columns = (
        "user_id_count",
        "labelled_rows",
        "user_id_is_click_mean",
        "user_depth_by_user_id_mean",
    )
    profiles_df = statistics.user_profile(spark, tiny_dir)
    assert content(
        profiles_df.select("user_id", *stat_columns, "top_product", "top_product_ratio")
    ) == [
        (1, 3, 3, 2 / 3, 7 / 3, 5, 2 / 3),
        (2, 2, 0, None, 0.5, 6, 0.5),
    ]


def test_unseen_keys(spark, tiny_dir):
    assert content(click_rates.unseen_key_report(spark, tiny_dir)) == [
        ("campaign_id", 0, 1, 0, 1, 1),
        ("product", 0, 0, 1, 1, 0),
        ("product_campaign_webpage_id", 0, 1, 1, 0, 1),
        ("product_category_id", 0, 0, 0, 2, 0),
        ("user_id", 1, 1, 0, 0, 1),
        ("webpage_id", 0, 0, 0, 2, 0),
    ]


def test_stream_label_join_uses_latest_non_null_label(spark, tiny_dir):
    expected = [(2, 1, 5, 0, 2), (3, 1, 6, 0, 0), (4, 2, None, None, 0)]
    assert content(stream_label_join(spark, tiny_dir)) == expected


def test_stored_feature_names_align_with_one_hot_and_vector_positions(
    spark, tiny_dir, folder
):
    row_filter = "dataset = 'train' AND id = 1"
    positions = (
        preparation.one_hot(spark, tiny_dir, folder.path)
        .filter(row_filter)
        .first()
        .positions
    )
    names = column(folder.table("vocabulary").read(), "name", "position")
    expected = {
        "product_5",
        "campaign_id_10",
        "webpage_id_300",
        "product_category_id_1",
    }
    assert {names[position] for position in positions} == expected

    vector = (
        preparation.design_matrix(spark, tiny_dir, folder.path)
        .filter(row_filter)
        .first()
        .features
    )
    names = column(folder.table("feature_names").read(), "name", "position")
    assert {("webpage_id", 300), ("gender", 1), ("hour", 10)} < set(
        zip(names, vector, strict=True)
    )

"""Test the prediction job and CLI end to end, from CSV input to a published submission."""

from pathlib import Path

import pandas as pd
import pytest

from clickforge import cli, statements
from clickforge.sources import files
from tests.support import column, create_df, to_pandas


def read_csv_folder(path):
    part_files = sorted(Path(path).glob("*.csv"))
    assert all(
        part_file.read_text().startswith("id,isClick\n") for part_file in part_files
    )
    frames = (
        pd.read_csv(part_file, float_precision="round_trip") for part_file in part_files
    )
    return pd.concat(frames).set_index("id").isClick.sort_index()


def test_missing_input_directory_exits_with_error(spark, tmp_path, folder):
    with pytest.raises(SystemExit, match="no delivery"):
        cli.main(
            ["predict", "--input", str(tmp_path / "absent"), "--output", folder.path]
        )

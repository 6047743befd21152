"""Join a narrow lookup table by key: broadcast if its measured size is small, otherwise shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.functions.sql import quoted
from clickforge.operators import joins
from clickforge.runtime import checkpoint_dataframe

# These tables are narrow, so their hash tables are many times larger than their measured size.
_BROADCAST_BYTES = 8 << 20


class SideTable:
    """A lookup table that is checkpointed and measured once, then reused across joins."""

    def __init__(self, table: DataFrame):
        self.rows = checkpoint_dataframe(table)
        threshold = table.sparkSession.conf.get(
            joins.BROADCAST_BYTES_CONF, str(_BROADCAST_BYTES)
        )
        self.bytes = joins.measure_size_bytes(self.rows)
        self._is_small = self.bytes <= int(threshold)

    def attach(self, df: DataFrame, *join_keys: str, **renames: str) -> DataFrame:
        """Apply column ``renames`` to the table and left-join it to ``df``. Hot keys are salted."""
        table = self.rows.withColumnsRenamed(renames)
        if self._is_small:
            return joins.left_join(df, F.broadcast(table), join_keys)
        return joins.salted_left_join(
            df, table, join_keys, joins.find_hot_keys(df, join_keys)
        )

    def matching(self, df: DataFrame, join_key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is in the table (semi join)."""
        return self._filtered(df, join_key, "semi")

    def missing(self, df: DataFrame, join_key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is null or not in the table (anti join)."""
        return self._filtered(df, join_key, "anti")

    def _filtered(self, df: DataFrame, join_key: str, how: str) -> DataFrame:
        keys = self.rows.select(quoted(join_key)).hint(
            "broadcast" if self._is_small else "merge"
        )
        return df.join(keys, join_key, how).select(*map(quoted, df.columns))

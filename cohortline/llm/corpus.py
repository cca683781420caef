"""Shared handling of ids, null texts and passthrough columns for all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from cohortline.llm.exchange import broadcast_if_small

# Composite key of a text: its id, plus a content hash to distinguish different texts with the same id.
KEY = ["id", "variant"]

MIN_ID = -(2**63)
MAX_ID = 2**63 - 1


class Corpus:
    """Wrapper for a DataFrame with an integer ``doc_id`` and a ``text`` column.

    Input columns get internal names so they cannot collide with an operator's intermediate columns. Null text is
    treated as empty, and a null id as ``missing_id``, which sorts last by default.
    """

    def __init__(self, docs: DataFrame, missing_id: int = MAX_ID):
        self._names = docs.columns
        self.doc_id = self.column("doc_id").cast("long")
        self.text = self.column("text").cast("string")
        self.body = coalesce(self.text, lit("")).cast("binary")
        renamed_df = docs.toDF(*(f"_{i}" for i in range(len(self._names))))
        self.rows = renamed_df.withColumns(
            {
                "id": coalesce(self.doc_id, lit(missing_id)),
                "variant": xxhash64(self.body),
            }
        )

    def column(self, name: str) -> Column:
        """Return the first input column whose lowercased name is ``name``."""
        lower_names = [col_name.lower() for col_name in self._names]
        if name not in lower_names:
            raise ValueError(f"documents need a column {name}, but have {self._names}")
        return col(f"_{lower_names.index(name)}")

    @property
    def texts(self) -> DataFrame:
        """A DataFrame of ``id``, ``variant`` and ``body`` (the text as UTF-8 bytes)."""
        return self.rows.select(*KEY, self.body.alias("body"))

    def beside(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the corpus on ``KEY`` to a materialized DataFrame with at most one row per key."""
        return self.rows.join(broadcast_if_small(results_df), KEY, how)

    def result(self, df: DataFrame, **outputs: Column) -> DataFrame:
        """Restore the input columns from ``df`` and append ``outputs``, replacing any column of the same name."""
        lower_names = [name.lower() for name in self._names]
        input_cols = [
            outputs.get(lower_names[i], col(f"_{i}")).alias(name)
            for i, name in enumerate(self._names)
        ]
        return df.select(
            *input_cols,
            *(
                value.alias(name)
                for name, value in outputs.items()
                if name not in lower_names
            ),
        )

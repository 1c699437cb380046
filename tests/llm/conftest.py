"""Fixtures for building document DataFrames."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.texts import DOCUMENTS_SCHEMA

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    *(
        "label",
        "toxic",
        "quality",
        "held_out",
        "score",
        "predicted",
        "kept",
        "count",
        "counts",
    ),
    *(
        "words",
        "size",
        "at",
        "seed",
        "row",
        "row_key",
        "text_key",
        "set_id",
        "item_id",
        "ids",
    ),
    *(
        "n_tokens",
        "n_words",
        "lang_pred",
        "languages",
        "findings",
        "spans",
        "found",
        "a.b",
    ),
)


@pytest.fixture
def documents(make) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition document DataFrames with conflicting extra columns."""

    def create_documents_df(rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
        extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
        return make(schema, *rows).repartition(3).withColumns(extra_columns)

    return create_documents_df

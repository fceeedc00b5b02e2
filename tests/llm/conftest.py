from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def documents(frame):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Extra columns are added whose names collide with the operators' intermediate columns.
    """

    def create_documents_df(rows: list[tuple]) -> DataFrame:
        docs = frame(
            [(*row, "web")[:3] for row in rows],
            "doc_id long, text string, source string",
        )
        return docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
        ).coalesce(3)

    return create_documents_df

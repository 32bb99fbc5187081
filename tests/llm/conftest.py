from __future__ import annotations

import os

import pytest

from tests.llm.rows import documents


@pytest.fixture(scope="session", params=["made", "sf0.01", "odd"])
def docs_folder(request, spark, tmp_path_factory) -> str:
    """A folder with made-up documents, or one of the test data folders."""
    if request.param != "made":
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    folder = str(tmp_path_factory.mktemp("made"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    return folder

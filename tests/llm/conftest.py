import os
from pathlib import Path

import pytest

from logmill.llm.jobs import TOKENIZER_FILE


@pytest.fixture
def documents(frame):
    """Return a factory that builds document DataFrames from ``(doc_id, text)`` tuples.

    Extra columns reuse the operators' internal column names to expose name collisions.
    """
    extra_columns = [
        "id",
        "row",
        "label",
        "score",
        "version",
        "copies",
        "place",
        "bucket",
        "spans",
        "kind",
        "found",
        "rate",
    ]

    def create_documents(rows):
        ddl = ", ".join(
            [
                "doc_id LONG",
                "text STRING",
                *(f"{name} STRING" for name in extra_columns),
            ]
        )
        return frame([(*row, *extra_columns) for row in rows], ddl)

    return create_documents


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

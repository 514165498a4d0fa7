"""Training-data operators are tested on small rows that the tests make up."""

import pytest


@pytest.fixture
def documents(spark):
    def make(*rows):
        """Rows of (doc_id, text) with columns whose names the operators use themselves."""
        return spark.createDataFrame(
            [(i, text, "en", f"src{(i or 0) % 2}", 0, "x", 1) for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, block string, epoch int",
        )

    return make

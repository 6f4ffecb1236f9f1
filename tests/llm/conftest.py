import pytest


@pytest.fixture
def documents(spark):
    """Builds a table of documents from texts; ids count from 0 unless given."""

    def build(texts, ids=None):
        rows = [(i, text) for i, text in zip(ids or range(len(texts)), texts)]
        # Columns whose names the operators use themselves must do no harm.
        return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as part", "2 as node").repartition(2)

    return build

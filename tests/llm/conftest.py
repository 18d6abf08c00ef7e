import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def stored_rows(tables) -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` tuples from the test dataset's documents table."""
    table = pq.read_table(
        f"{tables}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture
def without_python_tasks(spark, monkeypatch) -> None:
    """Fail if a DataFrame written to Parquet or collected with ``toArrow`` has a Python UDF in its plan."""
    empty_df = spark.range(0)

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().analyzed().toString()
            assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        type(empty_df.write),
        "parquet",
        with_plan_check(type(empty_df.write).parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        type(empty_df),
        "toArrow",
        with_plan_check(type(empty_df).toArrow, lambda df: df),
    )

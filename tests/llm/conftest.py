import pytest

# Rows that any document table may hold: nulls, empty and blank texts, repeated ids and rows.
ODD = [
    (1, "One text about Rivers and boats", "a"),
    (1, "One text about Rivers and boats", "a"),
    (2, "one TEXT about rivers and boats", None),
    (None, "one text about rivers and boats", "a"),
    (3, None, "b"),
    (4, "", "b"),
    (5, " \n\t", None),
    (6, "É" * 3 + " word " * 20_000, "b"),
    (None, None, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """ODD with further columns that carry names the operators use themselves."""
    rows = [(*r, 0, "x", 1.5, "y", True) for r in ODD]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, row int, id string, size double, component string, kept boolean"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

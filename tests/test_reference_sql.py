"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

import pytest

from tests.compare import SQL_DIR, duck, same_rows
from tests.conftest import data_dir
from tickwise.plans import queries as Q

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(Q, p.stem))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(Q, name)(spark, root)
    cols, expected = duck(root, (SQL_DIR / f"{name}.sql").read_text())
    ok, why = same_rows(df.columns, df.collect(), cols, expected)
    assert ok, why

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="onboardlens-test-")
    session = (SparkSession.builder.master("local[4]").appName("onboardlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ck)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows_equal(got, expected, rel=1e-7, abs_=1e-6):
    """Compare two row lists as multisets, doubles within a tolerance."""
    g = sorted([tuple(norm(x) for x in r) for r in got], key=_key)
    e = sorted([tuple(norm(x) for x in r) for r in expected], key=_key)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)

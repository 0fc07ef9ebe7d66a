"""Each single curation step returns the rows its SQL describes."""

import pytest

from conftest import assert_same_rows, data_dir
from larder.plans import steps


def _pairs():
    for name in dir(steps):
        if name.endswith("_SQL") and hasattr(steps, name[:-4].lower()):
            yield pytest.param(getattr(steps, name[:-4].lower()), getattr(steps, name), id=name[:-4].lower())


@pytest.mark.parametrize("step,sql", list(_pairs()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_step_matches_reference_sql(spark, step, sql, scale):
    root = data_dir(scale)
    assert_same_rows(step(spark, root), sql, root)

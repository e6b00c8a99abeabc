"""Every query with reference SQL matches it on the small and the odd tables."""

import pytest

from matchday import jobs, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql.load(name))

"""Every job that has a plain-SQL statement of its result, compared with DuckDB.

Runs over the smallest tables and over the odd copy (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from basketlens.plans import customers, runs

from helpers import close, duck, rows, sql_rows

# Means of doubles are summed in a different order by the two engines.
APPROXIMATE = {runs.segment_profiles: runs.SEGMENT_PROFILES_SQL}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_segment_profiles_close_to_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows(runs.segment_profiles(spark, data_dir), 12)
    want = sql_rows(duck(data_dir), runs.SEGMENT_PROFILES_SQL, 12)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert all((a is None and b is None) or close(a, b, 1e-9) for a, b in zip(g[3:], w[3:]))

"""Workload query shapes agree with their expected SQL on the standard and the odd tables."""

from __future__ import annotations

import pytest

from tableferry.jobs import school_queries as q
from tests.conftest import duck, rows_equal

CASES = [
    (q.filter_predicates, q.FILTER_PREDICATES_SQL),
    (q.project_arithmetic, q.PROJECT_ARITHMETIC_SQL),
    (q.join_inner, q.JOIN_INNER_SQL),
    (q.join_left, q.JOIN_LEFT_SQL),
    (q.join_derived_topk, q.JOIN_DERIVED_TOPK_SQL),
    (q.scalar_subquery, q.SCALAR_SUBQUERY_SQL),
    (q.agg_global, q.AGG_GLOBAL_SQL),
    (q.agg_count_distinct, q.AGG_COUNT_DISTINCT_SQL),
    (q.agg_group_having, q.AGG_GROUP_HAVING_SQL),
    (q.agg_conditional_ratio, q.AGG_CONDITIONAL_RATIO_SQL),
    (q.select_distinct, q.SELECT_DISTINCT_SQL),
    (q.window_rank, q.WINDOW_RANK_SQL),
    (q.window_topk_per_group, q.WINDOW_TOPK_PER_GROUP_SQL),
    (q.top_k, q.TOP_K_SQL),
    (q.limit_offset, q.LIMIT_OFFSET_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    got = [tuple(r) for r in job(spark, path).collect()]
    ok, why = rows_equal(got, duck(path, sql))
    assert ok, why

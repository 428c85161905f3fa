"""Writers' stored results against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same

from ledgerline.sinks import writers as w

CASES = [
    (w.write_upsert_job, w.WRITE_UPSERT_SQL),
    (w.write_strict_append_job, w.WRITE_STRICT_APPEND_SQL),
    (w.write_merge_collection_job, w.WRITE_MERGE_COLLECTION_SQL),
    (w.write_clustered_job, w.WRITE_CLUSTERED_SQL),
    (w.write_json_append_job, w.WRITE_JSON_APPEND_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_writer_against_reference_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), root, sql)

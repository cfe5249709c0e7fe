import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tallylake.llm import exact_dedup
from tallylake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tallylake.session import overridden
from tallylake.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    has_same_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + number, "a  hot\ttext"[: 11 - number % 2]) for number in range(60)),
    (50, "a hot\r\n text"),
    (51, " a hot text"),
    (52, "A hot text"),
    (None, "a hot text"),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for i, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), i == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(("partitions", "steps"), [(1, 4), (11, 1), (20, 4)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(spark, partitions, steps):
    assert has_same_rows(
        exact_duplicates(make_documents_df(spark, ROWS, partitions), steps),
        reference_exact_dedup(ROWS),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    with patch.object(exact_dedup, "_digest", lambda text: lit(b"same")):
        result_df = exact_duplicates(make_documents_df(spark, ROWS)).drop("text_sha256")
    assert has_same_rows(result_df, (row[:-1] for row in reference_exact_dedup(ROWS)))


def test_dedup_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduped_df.exceptAll(docs_df).isEmpty()
    assert has_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in reference_exact_dedup(ROWS) if row[3]],
    )


def test_eight_partitions_use_three_sort_merges_and_no_python_udfs(spark):
    plan = get_physical_plan(
        exact_duplicates(make_documents_df(spark, ROWS, 8), steps_per_round=1)
    )
    assert plan.count("SortAggregate") == 2 * 3
    assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_dedup_shuffles_texts_once(spark):
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(
            drop_exact_duplicates(materialize(make_documents_df(spark, ROWS[:5])))
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1

"""Compare each deterministic query, row by row, with a SQL or brute-force reference implementation."""

import pytest
from readspark.queries import mapping
from readspark.queries.catalog import get_all_queries
from tests.comparing import assert_same_rows
from tests.expected_searches import ExpectedSearches
from tests.labs import get_reference_sql

QUERIES_WITH_SQL = [
    query for query in get_all_queries().values() if get_reference_sql(query)
]
QUERIES_WITH_BRUTE_FORCE = [
    query
    for name, query in get_all_queries().items()
    if hasattr(ExpectedSearches, name)
]


@pytest.mark.parametrize("query", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(any_lab, query):
    assert_same_rows(
        any_lab.run(query).rows, getattr(any_lab.expected, query.__name__)()
    )


def test_gapped_alignment_is_optimal(any_lab):
    expected = any_lab.expected
    candidates = {
        read_id: hits
        for read_id, _, _, seq, _ in expected.mappable
        if (hits := expected.genome.gapped(seq))
    }
    rows = any_lab.run(mapping.align_reads_gapped).rows
    assert sorted(row.read_id for row in rows) == sorted(candidates)
    for read_id, score, *alignment in rows:
        assert (-score, *alignment) in candidates[read_id]
        assert (-score, *alignment[:3]) == candidates[read_id][0][:4]


@pytest.mark.parametrize(
    "name", ["spliced_alignment", "transcribed_loci", "stream_gene_counts"]
)
def test_results_are_unchanged_without_broadcast_joins(shuffled, name):
    query = get_all_queries()[name]
    expected = (
        shuffled.sql(get_reference_sql(query))
        if get_reference_sql(query)
        else getattr(shuffled.expected, name)()
    )
    assert_same_rows(shuffled.run(query).rows, expected)

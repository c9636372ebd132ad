import pytest

from terrace.jobs import get_equivalent_sql
from terrace.llm.queries import benchmark_overlap, line_frequency_verdicts, url_verdicts
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query", [line_frequency_verdicts, url_verdicts, benchmark_overlap]
)
def test_query_matches_equivalent_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, get_equivalent_sql(query))

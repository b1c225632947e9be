"""Tests common to all corpus queries: parity with their equivalent SQL and handling of empty tables."""

import duckdb
import pytest

from tests.llm.support import write_corpus
from tests.support.rows import assert_same_rows
from weirworks.equivalent_sql import equivalent_sql
from weirworks.llm import queries

LEADING_COLUMNS = {
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.threaded_chats: "conv_id:bigint,part:bigint,n_messages:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.near_copies: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("query", list(filter(equivalent_sql, LEADING_COLUMNS)))
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.sql(f"FROM read_parquet('{sample_dir}/documents.parquet')").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, sample_dir), conn.sql(equivalent_sql(query)).fetchall()
        )

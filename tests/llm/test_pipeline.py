"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, replace_words, prose
from tests.samples import make_arrow_table
from viewtide.llm.tables import SCHEMAS
from viewtide.llm.token_cache import tokenizer_file


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    passage = prose("passage", 51)
    clean_texts = {n: prose(n) for n in range(20)}
    texts = clean_texts | {
        20: "too short",
        21: prose("junk").replace(" ", " $$$ "),
        22: replace_words(clean_texts[0], 5),
        23: clean_texts[1],
        24: f"{prose(24)}({passage})",
        25: f"{prose(25)}[{passage}]",
        26: f"{prose(26)} password=hunter2hunter2",
    }
    pyarrow.parquet.write_table(
        make_arrow_table(SCHEMAS["documents"], texts.items()),
        tmp_path / "documents.parquet",
    )
    ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    modified_texts = {
        24: f"{prose(24)}()",
        25: f"{prose(25)}[]",
        26: f"{prose(26)} password=[SECRET]",
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == clean_texts | modified_texts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs_df = make_documents_df(EDGE_CASE_TEXTS)
    result_df = stage(spark, docs_df, "")
    assert {(-4,), (-5,), (-6,), (None,)} <= set(
        collect_sorted_rows(result_df, "doc_id")
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), "").collect() == []

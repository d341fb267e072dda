from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from ledgerloom.sources.scratch import materialize
from tests.llm.support import DOCUMENT_DDL, documents, create_df, prose


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (n, prose(n), "en", "hot" if n < 80 else f"source{n % 4}", len(prose(n)))
        for n in range(100)
    ]
    rows += [
        (100, None, None, None, None),
        (101, "spam and eggs " * 99, "en", "hot", 0),
        (102, prose(99).upper(), "en", "hot", 0),
        rows[98],
        # Synthetic email address, not real PII.
        (103, prose(103) + " jo@example.com", None, None, None),
        (None, prose(104, 30_000), "en", "source0", None),
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "fingerprint", "spans", "slot", "document", "start"], F.lit("mine")
    )
    docs = create_df(spark, rows, DOCUMENT_DDL).withColumns(conflicting_columns)
    input_dtypes, results = docs.dtypes, []
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, pieces = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(100), 98, 102, 103, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(100), 103, None]
    )
    assert {row.text for row in redacted} - {row.text for row in deduplicated} == {
        prose(103) + " [EMAIL]"
    }
    assert len(redacted) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in redacted
    )
    assert 35 <= sum(row.source == "hot" for row in mixed) <= 39 and set(mixed) <= set(
        redacted
    )
    assert {row for row in redacted if row.source != "hot"} <= set(mixed)
    assert 17 <= sum(row.source == "hot" for row in mixed[:30]) <= 20
    assert {row.doc_id for row in pieces} == {row.doc_id for row in mixed}
    assert sum(row.length for row in pieces) == sum(
        row.doc_tokens for row in pieces if row.start == 0
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []

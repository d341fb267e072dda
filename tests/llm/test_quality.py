import base64
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm.quality import assess_quality, filter_quality_documents
from ledgerloom.llm.queries import quality_verdicts, read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    nine_words = "a b c d e f g h i "
    boundary_texts = [
        nine_words + nine_words + " ".join(map(str, range(n_unique)))
        for n_unique in (41, 42)
    ]
    texts = EDGE_CASE_TEXTS + boundary_texts + [prose(0, 19), prose(0, 20)]
    texts += [
        "".join(rng.choices(["a ", "b ", "é#\n"], [6, 3, 1], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = (
        assess_quality(documents(spark, texts))
        .sort("doc_id")
        .select(*columns)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        reference_statistics(text or "") for text in texts
    ]


def test_compression_bands_reject_degenerate_texts_that_pass_base_rules(spark):
    # Synthetic, deliberately degenerate texts.
    noise = base64.encodebytes(random.Random(0).randbytes(6000)).decode()
    listing = "\n".join(f"item {number} is now in stock" for number in range(300))
    cyrillic = prose(3, 600).translate(
        {ord("a") + offset: 0x430 + offset for offset in range(26)}
    )
    expected_reasons = {
        noise: "incompressible",
        listing: "repetitive",
        prose(1, 1500) + "\n" + noise: "odd_chunks",
        prose(2, 6000) + "\n" + listing: None,
        cyrillic: None,
        **{prose(n_words, n_words): None for n_words in (20, 40, 100, 1000, 50_000)},
    }
    rows = (
        assess_quality(documents(spark, list(expected_reasons)))
        .sort("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept, row.rejected_as) for row in rows] == [
        (False, reason is None, reason) for reason in expected_reasons.values()
    ]


def test_keeps_clean_documents_that_pass_base_rules(spark, medium_extract):
    clean_labels = read_table(spark, medium_extract, "labels").filter("quality = 1")
    verdicts = (
        quality_verdicts(spark, medium_extract)
        .join(clean_labels, "doc_id")
        .filter("NOT base_failed")
    )
    assert [row.kept for row in verdicts.select("kept").distinct().collect()] == [True]


def test_handles_column_name_conflicts_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [prose(0), None]).withColumns(
        {"kept": F.lit("mine"), "added": F.lit(1), "a.b": F.lit(2)}
    )
    assert (
        filter_quality_documents(docs.union(docs)).collect()
        == docs.filter("doc_id = 0").collect() * 2
    )
    assert [
        (row.kept, row.added) for row in assess_quality(docs).sort("doc_id").collect()
    ] == [(True, 1), (False, 1)]
    assert assess_quality(documents(spark, [])).collect() == []

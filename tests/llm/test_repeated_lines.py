from collections import Counter

from foldwise.llm import queries
from foldwise.llm.repeated_lines import (
    LineRule,
    clean_lines,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    documents,
    collect_sorted_tuples,
)
from tests.support import physical_plan


def brute_force_line_deduplication(texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        key for lines in lines_by_doc for key in set(map(normalize, lines)) if key
    )
    retained_by_doc = [
        [line for line in lines if doc_frequency[normalize(line)] < min_documents]
        for lines in lines_by_doc
    ]
    return [
        (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
        for doc_id, (text, lines, retained_lines) in enumerate(
            zip(texts, lines_by_doc, retained_by_doc)
        )
    ]


def test_cleaned_lines_match_brute_force(spark, large_corpus):
    long_text = "\n".join(
        "menu" if i % 63 < 2 and i < 4000 else f"line {i}" for i in range(5000)
    )
    texts = [
        *(
            f"own {i}\n{variant}\n\nÉcole"
            for i, variant in enumerate(["Menu", " MENU\t", "menu\r", "menu\u00a0"])
        ),
        "école\ntwice\ntwice\ntwice",
        "twice\nmenu",
        "menu",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    cleaned_df = clean_lines(documents(spark, texts), LineRule(min_documents=3))
    assert collect_sorted_tuples(cleaned_df) == brute_force_line_deduplication(texts, 3)
    assert "Python" not in physical_plan(cleaned_df) and "Arrow" not in physical_plan(
        cleaned_df
    )


def test_bitmaps_contain_only_changed_blocks_and_respect_keep_first(spark):
    texts = ["a\nmenu\nmenu", "\n" * 130 + "menu", "b"]
    bitmaps = build_keep_bitmaps(
        documents(spark, texts), LineRule(min_documents=2, keep_first=True)
    )
    assert collect_sorted_tuples(bitmaps.select("key.doc_id", "keep")) == [
        (0, [(0, ~0b100)]),
        (1, [(2, ~0b100)]),
    ]


def test_duplicate_rows_count_once_and_other_columns_pass_through(spark):
    docs = make_edge_case_df(spark, ["only here\nshared", "shared\nrest"])
    cleaned_df = drop_repeated_lines(docs, LineRule(min_documents=2))
    assert cleaned_df.dtypes == docs.dtypes and collect_sorted_tuples(
        cleaned_df, *CONFLICTING_COLUMNS
    ) == collect_sorted_tuples(docs, *CONFLICTING_COLUMNS)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (None, None),
        (0, "only here"),
        (0, "only here"),
        (1, "rest"),
    ]


def test_empty_table(spark):
    assert collect_sorted_tuples(clean_lines(documents(spark, []))) == []

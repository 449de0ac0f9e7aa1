"""Tests that applying edit batches incrementally to stored tables matches a full recomputation over the edited reviews."""

import pytest

from quillprint.plans import refresh
from quillprint.queries.corpus_sql import REFRESH_TERM_STATS
from quillprint.queries.inputs import QueryInputs
from quillprint.queries.sentiment_sql import REFRESH_EDITED_FEATURES
from quillprint.schemas import REVIEW_EDITS
from quillprint.sources.tables import create_local_df
from tests.made_up import LEXICON, make_edit, write_tables
from tests.support import assert_matches_sql, count_parquet_rows

EDIT_BATCHES = [
    [
        make_edit(5, 0, day=3, text="great film"),
        make_edit(6, 1, day=3, withdrawn=True),
        make_edit(7, 9, day=1, text="bad new toy"),
    ],
    [
        make_edit(9, 0, day=2, text="too late"),
        make_edit(4, 0, day=3, text="loses the tie"),
        make_edit(1, 1, day=1, text="too late"),
    ],
    [
        make_edit(10, 9, day=2, withdrawn=True),
        make_edit(11, 1, day=4, text="good again"),
        make_edit(12, 0, day=3, text=None),
    ],
    [make_edit(13, 77, day=1, withdrawn=True)],
]


@pytest.fixture
def inputs(spark, tmp_path):
    reviews = [
        {"review_id": n, "review_text": text}
        for n, text in enumerate(["good book", "awful film", "good toy"])
    ]
    edits = [row for batch in EDIT_BATCHES for row in batch]
    return QueryInputs(
        spark,
        write_tables(
            tmp_path / "tables", reviews=reviews, review_edits=edits, lexicon=LEXICON
        ),
    )


def test_features_reflect_latest_edits(spark, inputs, tmp_path):
    lexicon = inputs.lexicon()
    for batch in EDIT_BATCHES + EDIT_BATCHES[:1]:
        table = refresh.store_features(
            inputs.table("reviews"), lexicon, f"{tmp_path}/features"
        )
        refresh.refresh_features(
            table, create_local_df(spark, batch, REVIEW_EDITS), lexicon
        )
    assert_matches_sql(table.read(), REFRESH_EDITED_FEATURES, inputs.data_dir)
    assert table.version == 4, "late and repeated edits commit nothing"


def test_term_stats_reflect_latest_edits(spark, inputs, tmp_path):
    reviews = inputs.table("reviews")
    term_rule = inputs.corpus_terms()
    for batch in EDIT_BATCHES + EDIT_BATCHES[:1]:
        table = refresh.store_term_stats(reviews, term_rule, f"{tmp_path}/stats")
        refresh.update_term_stats(
            table, reviews, create_local_df(spark, batch, REVIEW_EDITS), term_rule
        )
    expected_sql = f"SELECT * EXCLUDE df_change FROM ({REFRESH_TERM_STATS})"
    assert_matches_sql(
        refresh.read_term_stats(table).drop("idf"), expected_sql, inputs.data_dir
    )
    assert table.version == 4, "late and repeated edits commit nothing"


def test_small_batch_after_large_history_writes_only_changed_rows(
    spark, inputs, tmp_path
):
    reviews = inputs.table("reviews")
    term_rule = inputs.corpus_terms()
    lexicon = inputs.lexicon()
    feature_table = refresh.store_features(reviews, lexicon, f"{tmp_path}/features")
    stats_table = refresh.store_term_stats(reviews, term_rule, f"{tmp_path}/stats")
    for batch in (
        [make_edit(n, n, day=1, text=f"old{n}") for n in range(2000)],
        [make_edit(2000, 5, day=2, text="new")],
    ):
        counts_before = count_parquet_rows(tmp_path / "features"), count_parquet_rows(
            tmp_path / "stats"
        )
        refresh.refresh_features(
            feature_table, create_local_df(spark, batch, REVIEW_EDITS), lexicon
        )
        refresh.update_term_stats(
            stats_table, reviews, create_local_df(spark, batch, REVIEW_EDITS), term_rule
        )
    assert (
        count_parquet_rows(tmp_path / "features") - counts_before[0] == 2
    ), "one feature row and one ledger entry"
    assert (
        count_parquet_rows(tmp_path / "stats") - counts_before[1] == 3
    ), "two terms and one ledger entry"

"""Tests that the bitmap semi-join matches a regular semi-join."""

from random import Random

import pytest

from casewatch.operators.bitmaps import WORDS_SETTING, build_bitmaps
from casewatch.sources.scratch import materialize
from casewatch.sources.tables import create_local_table

NUMBERS = [*range(-130, 700), -(2**63), 2**60, 2**63 - 1]
SCHEMA = "lane int, number bigint"


@pytest.mark.parametrize(("n_wanted", "most_words"), [(300, 1000), (300, 10), (0, 10)])
def test_bitmap_ranges_return_each_matching_row_once(
    spark, settings, n_wanted, most_words
):
    settings(WORDS_SETTING, str(most_words))
    rows = [(lane, number) for lane in (0, 1) for number in NUMBERS]
    lookup_keys = Random(0).choices(rows, k=n_wanted) + rows[-3:] * bool(n_wanted)
    bitmaps = build_bitmaps(
        materialize(create_local_table(spark, lookup_keys, SCHEMA)), "number"
    )
    df = create_local_table(spark, rows, SCHEMA)
    matched_rows = [
        tuple(row) for bitmap in bitmaps for row in bitmap.keep(df, ["lane"]).collect()
    ]
    assert sorted(matched_rows) == sorted(set(lookup_keys))
    if n_wanted > most_words:
        assert len(bitmaps) > 2 and all(
            bitmap.words.count() <= 12 for bitmap in bitmaps
        )

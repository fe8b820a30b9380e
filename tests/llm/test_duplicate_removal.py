"""Near-duplicate removal keeps one row of every group, also where ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

from exposure_stats.llm import simhash
from tests.llm.test_operators import SCHEMA, words


def test_one_row_of_every_group_stays(spark):
    a, b, c, d = (words(60, seed) for seed in range(11, 15))
    made = [
        (3, a), (3, a), (5, a), (None, a),  # a part loaded twice, a copy, and one without an id
        (None, b), (None, b),
        (3, c),  # an id used again for another text
        (5, d), (9, d.replace("the", "THE")),  # equal once A-Z are lower-cased
        (7, None), (8, ""), (8, ""),
    ]
    docs = spark.createDataFrame([(i, text, *["x"] * 8) for i, text in made], SCHEMA)
    kept = simhash.keep_first_of_each(docs)
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter([(3, a), (None, b), (3, c), (5, d), (7, None)])
    assert all(row.bits == row.component_id == "x" for row in rows)
    again = simhash.keep_first_of_each(kept).collect()
    assert Counter(again) == Counter(rows)
    assert simhash.keep_first_of_each(docs.limit(0)).count() == 0

"""Exact duplicates against a plain version. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from precis.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, digest string, row string, kept string"


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", text).encode()).digest()].append((-len(text), doc_id is None, doc_id))
    return {digest: (min(members)[2], len(members)) for digest, members in groups.items()}


def test_one_row_of_equal_texts_stays(spark):
    draw = random.Random(1)
    texts = [None, "", " \t", "a b", "ab", "a b", "é 漢\r\n", "é漢", "x" * 200_000, "x " * 200_000]
    rows = [(i, draw.choice(texts)) for i in range(500)] + [(i, "everywhere") for i in range(500, 1000)]
    rows += [(7, rows[7][1])] * 3 + [(None, "ab"), (None, "only this")]
    draw.shuffle(rows)
    table = spark.createDataFrame([(*row, "other", "columns", "too") for row in rows], SCHEMA)
    found = exact_duplicates(table).collect()
    assert len(found) == len(rows)
    expected = plain(rows)
    kept = defaultdict(int)
    for r in found:
        assert (r["keep_id"], r["group_size"]) == expected[bytes(r["digest"])]
        kept[bytes(r["digest"])] += r["kept"]
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert set(kept) == set(expected) and set(kept.values()) == {1}


def test_no_documents_give_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

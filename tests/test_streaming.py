"""Streaming jobs over small landed files, with a restart between arrivals."""

import os
import time

import pandas as pd
from pyspark.sql import functions as F
from precis.sources.corpus import read_corpus
from precis.sources.lines import distinct_lines

# Made-up corpus files: day folders, a late file, a repeated line, broken lines.
FILES = [
    ("/corpus/2026/01/01/a.txt", "2026-01-01 03:00:00", ["T<====>1<====>alpha beta. gamma", "T<====>2<====>beta delta", "broken"]),
    ("/corpus/2026/01/01/b.txt", "2026-01-01 05:00:00", ["T<====>3<====>alpha. zeta eta", "T<====>3<====>alpha. zeta eta"]),
    ("/corpus/2026/01/02/c.txt", "2026-01-02 04:00:00", ["T<====>1<====>omega beta. alpha", "", "T<====>x<====>word"]),
    ("/corpus/2026/01/01/d.txt", "2026-01-09 00:00:00", ["T<====>4<====>late alpha. late beta"]),
]


def _land(folder, files, first):
    os.makedirs(folder, exist_ok=True)
    for i, (path, modified, lines) in enumerate(files):
        offsets, position = [], 0
        for line in lines:
            offsets.append(position)
            position += len(line.encode()) + 1
        frame = pd.DataFrame(
            {"path": path, "offset": offsets, "line": lines, "modified_at": pd.Timestamp(modified)}
        )
        if path.endswith("b.txt"):
            frame["offset"] = [0, 0]
        target = os.path.join(folder, f"arrival-{first + i:03d}.parquet")
        frame.to_parquet(target, index=False)
        stamp = time.time() - 1000 + first + i
        os.utime(target, (stamp, stamp))


def _all_lines(spark):
    rows = []
    for path, modified, lines in FILES:
        offsets, position = [], 0
        for line in lines:
            offsets.append(position)
            position += len(line.encode()) + 1
        if path.endswith("b.txt"):
            offsets = [0, 0]
        rows += [(path, o, line, modified) for o, line in zip(offsets, lines)]
    return spark.createDataFrame(rows, "path string, offset bigint, line string, modified_at string").withColumn(
        "modified_at", F.to_timestamp("modified_at")
    )


def test_only_files_loaded_twice_are_shuffled(spark, tmp_path):
    rows = [("once", i, f"text {i}") for i in range(50)] + [("twice", i, f"copy {i}") for i in range(50)] * 2
    schema = "path string, offset bigint, line string"
    lines = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, distinct_lines(lines).collect())) == sorted(set(rows))
    single = spark.createDataFrame(rows[:50], schema)
    assert distinct_lines(single) is single

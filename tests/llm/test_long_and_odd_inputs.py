"""Long texts, odd rows and the many ways of writing down a secret.

All texts, pages, names and passwords here are made up for the tests.
"""

import os
import random
import re
import time
from array import array

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from precis.llm import language_id, main_text, mixing, piece_encoding, secret_scan

HIDDEN = "Zx81-Qr7_" + "kk42pLm9"


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (f'define("DB_PASSWORD", "{HIDDEN}");', 'define("DB_PASSWORD", "[secret]");'),
        (f'<add key="DbPassword" value="{HIDDEN}"/>', '<add key="DbPassword" value="[secret]"/>'),
        (f"<password>{HIDDEN}</password>", "<password>[secret]</password>"),
        (f"- name: DB_PASSWORD\n  value: {HIDDEN}\n", "- name: DB_PASSWORD\n  value: [secret]\n"),
        ('db_pwd = "Zx81\\"Qr7_kk42"; x = 1', 'db_pwd = "[secret]"; x = 1'),
        (f"db_pwd = KEY\nKEY = '{HIDDEN}'", "db_pwd = KEY\nKEY = '[secret]'"),
        (f"a = b\nb = c\nc = '{HIDDEN}'\npwd = a", "a = b\nb = c\nc = '[secret]'\npwd = a"),
        ("db_pwd = 'Zx81-Qr7_' + 'kk42pLm9'", "db_pwd = '[secret]'"),
        ("db_pwd = (\n  'Zx81-Qr7_'\n  'kk42pLm9'\n)", "db_pwd = (\n  '[secret]'\n)"),
        (f'db_pwd = prefix + "{HIDDEN}"', 'db_pwd = prefix + "[secret]"'),
        (f"{'x' * 300}_pwd = '{HIDDEN}'", f"{'x' * 300}_pwd = '[secret]'"),
        (f"color = '{HIDDEN}'", f"color = '{HIDDEN}'"),
    ],
)
def test_secrets_in_many_forms(text, masked):
    assert secret_scan.masked(text) == masked


def test_pattern_spans_equal_plain_patterns():
    draw = random.Random(8)
    parts = ["password", "Api_Key", "apikey", "token", '"', "'", " ", "=", ":", "AKIA", "A1B2C3D4E5F6G7", "0123456789abcdef", "x/y+z", "\n", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        plain = [
            (m.start(), "assign", m.end())
            for m in re.finditer(
                r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII
            )
            if len(m[2]) >= 12
        ]
        plain += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        plain += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert {s for s in secret_scan.find_spans(text) if s[1] != "literal"} == set(plain)


def test_long_inputs_take_time_in_proportion():
    began = time.monotonic()
    for text in ("a-" * 100_000, "a=" * 50_000, "key='" * 50_000, "key='k=\"a\"' + " * 20_000, "<a>" * 50_000, "(" * 200_000):
        secret_scan.find_spans(f"token {text}")
    for page in ('<p title="x>one</p><p>two</p> ' * 30_001, "<a '" * 200_001, "<a " * 300_000, "<!" * 300_000):
        main_text.parse(page)
    assert time.monotonic() - began < 40


def test_pieces_of_a_long_word_equal_the_library():
    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "".join(random.Random(9).choices("etaoinshrdlu", k=100_000))
    ids = piece_encoding.PieceCodec(model).encode(text)
    assert list(array("i", ids)) == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)


def test_signs_that_are_no_letters_have_no_language(spark):
    fitted = language_id.LanguageModel(["\x01", "a", "▁"], ["x"], np.full((3, 1), 0.3))
    rows = spark.createDataFrame([(1, "²"), (2, "½ Ⅷ"), (3, "² a")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(rows, fitted).collect()}
    assert found == {1: "und", 2: "und", 3: "x"}


def test_rates_stay_near_one_where_targets_allow_it(spark):
    """The rates equal those of a plain projected gradient descent over all documents at once."""
    draw = random.Random(10)
    words = {"up": ["good", "fine", "nice", "it"], "down": ["bad", "poor", "sad", "it"]}
    kinds = [draw.choice(["up", "up", "down"]) for _ in range(120)]
    texts = [(i, " ".join(draw.choices(words[k], k=draw.randint(3, 40)))) for i, k in enumerate(kinds)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(kinds)), "doc_id long, domain string")
    rows = mixing.mixing_rates(table, labels, {"up": 0.9, "down": 0.1}).collect()
    tokens = np.array([r["tokens"] for r in rows], float)
    shares = np.array([[r["shares"]["down"], r["shares"]["up"]] for r in rows])
    weights, wanted = tokens / tokens.sum(), np.array([0.1, 0.9])
    rates = np.ones(len(rows))
    for _ in range(20_000):
        rates = np.maximum(0, rates - shares @ (shares.T @ (weights * rates) - wanted))
    assert np.allclose(shares.T @ (weights * [r["rate"] for r in rows]), wanted, atol=1e-5)
    assert np.allclose([r["rate"] for r in rows], rates, atol=0.01)


def test_copies_meet_rates_above_one(spark):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    rates = table.select("doc_id", F.when(F.col("doc_id") < 10_000, 1.25).when(F.col("doc_id") < 15_000, 0.6).otherwise(0.4).alias("rate"))
    out = mixing.repeat_by_rate(table, rates)
    assert abs(out.where("doc_id < 10000").count() - 12_500) < 200
    assert out.where("doc_id < 10000").distinct().count() == 10_000
    assert out.where("doc_id >= 10000").count() == 5_000 and out.where("doc_id >= 15000").count() == 0

"""The operators for training data against plain versions, round trips and held-out accuracy.

All texts, keys and chats here are made up for the tests.
"""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from precis.llm import (
    kd_search,
    language_id,
    main_text,
    mixing,
    multi_index,
    near_duplicates,
    ngram_scoring,
    piece_encoding,
    secret_scan,
    tool_calls,
    vectors,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def model():
    return piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def docs(spark, texts, lang=None):
    rows = [(i, t, lang, "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_pieces_equal_the_library_on_odd_texts(spark, model):
    draw = random.Random(5)
    parts = ["the", "ing", " ", "  ", "▁", "\n", "é", "漢", "x1", "&&&", "\t", "aaaa", "==", "😀", "\0", "m²."]
    texts = [None, "", "a" * 30_000, *("".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(500))]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_encoding.encode_texts(docs(spark, texts), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids)
    assert piece_encoding.encode_texts(docs(spark, []), model).count() == 0


def test_two_pieces_fit_if_merging_their_text_gives_them_again(model):
    codec, draw = piece_encoding.PieceCodec(model), random.Random(1)
    some = draw.sample([i for i, p in codec.pieces.items() if i in codec.left_edge and len(p) < 6], 300)
    for a, b in zip(some, draw.sample(some, len(some)), strict=True):
        left, right = codec.pieces[a], codec.pieces[b]
        assert codec._fits((a, b)) == (codec.merge(left + right) == [left, right])


def test_language_on_held_out_texts(spark, model):
    words = {"en": "the house and water with many old trees by", "de": "das haus und wasser mit vielen alten bäumen bei"}
    draw = random.Random(2)

    def text(lang):
        return " ".join(draw.choices(words[lang].split(), k=20))

    train = [(i, text(lang), lang, None, None) for i, lang in enumerate(["en", "de"] * 30)]
    fitted = language_id.learn(spark.createDataFrame(train, DOCS), model)
    texts = [text("en"), text("de").upper(), "12 !?", None, "", "漢字"]
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs(spark, texts), fitted).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert found[5]["lang_pred"] in ("en", "de") and all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language_id.learn(spark.createDataFrame([], DOCS), model)
    assert {r["lang_pred"] for r in language_id.predict_languages(docs(spark, texts), nothing).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    pieces = ["\x01", "a", "b", "ab", "▁", "▁a", "▁ab"]
    rates = np.random.default_rng(0).random((len(pieces), 2))
    fitted = language_id.LanguageModel(pieces, ["x", "y"], rates)

    def total(text, i):
        return 1.0 if not text else sum(
            rates[pieces.index(text[:n]), i] * total(text[n:], i) for n in range(1, len(text) + 1) if text[:n] in pieces
        )

    words = ["ab", "abab", "b", "aab"]
    lattice = fitted.lattice(words)
    found = lattice.forward(rates)[lattice.finish]
    assert np.allclose(found, [[total("▁" + w, i) for i in (0, 1)] for w in words])


def similar_pairs(texts, least=0.8):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    return {(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}


def test_near_duplicate_classes_equal_all_pairs(spark):
    draw = random.Random(3)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(120)] for _ in range(12)]
    texts = [None, "", "  ", "one two", "One  two", "one three"]
    for i, words in enumerate(base):
        for copy in range(20 if i == 0 else 4):
            changed = list(words)
            for _ in range(copy % 3):
                changed[draw.randrange(120)] = "changed"
            texts.append(" ".join(changed))
    parent = list(range(len(texts)))
    for a, b in sorted(similar_pairs(texts)):
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == parent
    assert near_duplicates.near_duplicate_classes(docs(spark, [])).count() == 0


def test_similar_pairs_within_a_large_family_are_found(spark):
    # All share 260 of 296 shingles (similarity 0.78); two neighbours share 6 more (0.82).
    common = [f"c{i}" for i in range(264)]
    texts = []
    for i in range(300):
        shared, own = [f"p{i // 2}-{j}" for j in range(6)], [f"o{i}-{j}" for j in range(30)]
        texts.append(" ".join([*common, *shared, *own]))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def test_repeated_passages_do_not_hide_copies(spark):
    texts = []
    for i in range(20):
        words = [f"w{i}-{j}" for j in range(300)]
        texts += [" ".join(words), " ".join(words + words[-24:] * 200)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(40)}


def test_classes_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 5)], "a long, b long")
    found = {r["id"]: r["class"] for r in near_duplicates.classes_of(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 5: 5, 7: 5}


def test_secrets_by_pattern_and_by_name(spark):
    hidden = "Zx81-Qr7_" + "kk42pLm9"
    text = f"key = '{hidden}'\ndb_password = key\ncolor = '{hidden[::-1]}'\napi_key: abcdef012345\nAKIA{'A1' * 8} {'0f' * 8}"
    spans = secret_scan.find_spans(text)
    assert {(kind, text[a:b]) for a, kind, b in spans} >= {
        ("literal", hidden), ("assign", "api_key: abcdef012345"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 8)
    }
    assert hidden[::-1] not in {text[a:b] for a, _, b in spans}
    rows = {r["doc_id"]: r for r in secret_scan.secret_digests(docs(spark, [text, None, "", "token = short"])).collect()}
    assert [rows[0][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 1, 1]
    assert rows[1]["spans"] == rows[2]["spans"] == rows[3]["spans"] == ""
    masked = secret_scan.mask_secrets(docs(spark, [text, None])).orderBy("doc_id").collect()
    assert hidden not in masked[0]["text"] and masked[0]["n_chars"] == len(masked[0]["text"]) and masked[1]["text"] is None


def test_unquoted_settings_are_masked_whole():
    # Made-up passwords.
    text = "DB_PASSWORD=p@ssw0rd!2024\nexport API_TOKEN=Tr0ub4dor&3xyzQ # note\ndb_secret: !x9#Lq(7vT\n"
    assert secret_scan.masked(text) == "DB_PASSWORD=[secret]\nexport API_TOKEN=[secret] # note\ndb_secret: [secret]\n"
    code = "password = read_password(user, 12)\ntoken = session.tokens[3].value;\n"
    assert [code[a:b] for _, a, b in secret_scan.assigned_literals(code)] == ["read_password", "session.tokens"]


def brute_force(ids, points, asked, k):
    out = []
    for q in asked:
        order = sorted((-float((points[q] * points[i]).sum()), ids[i]) for i in range(len(ids)) if i != q)[:k]
        out += [(ids[q], rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    return sorted(out)


def vector_table(spark, points):
    odd = [(900, None), (901, [float("nan"), 1.0]), (902, [None, 1.0])]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + odd
    return vectors.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")


def test_exact_search_with_ties_over_several_shards(spark):
    points = np.random.default_rng(4).integers(-4, 5, (700, 6))
    points[50:90] = points[50]
    table = vector_table(spark, points)
    found = kd_search.exact_top_k(table, table.where("id % 20 = 0"), k=7, shard=200, block=10).collect()
    assert sorted(map(tuple, found)) == brute_force(range(700), points, range(0, 700, 20), 7)
    few = kd_search.exact_top_k(table.where("id < 3"), table.where("id = 0"), k=7).count()
    assert few == 2 and kd_search.exact_top_k(table.where("id < 0"), table.where("id < 0")).count() == 0


def test_multi_index_recall(spark):
    points = np.random.default_rng(5).normal(size=(800, 8)).astype(np.float32).astype(float)
    table = vector_table(spark, points)
    found = multi_index.approximate_top_k(table, table.where("id % 20 = 0"), k=10, group=100).collect()
    want = {(q, i): s for q, _, i, s in brute_force(range(800), points, range(0, 800, 20), 10)}
    hits = [r for r in found if (r["query_id"], r["id"]) in want]
    assert len(hits) >= 0.9 * len(want) and len(found) == len(want)
    assert all(math.isclose(r["score"], want[r["query_id"], r["id"]]) for r in hits)
    assert multi_index.approximate_top_k(table.where("id < 0"), table.where("id < 0")).count() == 0


def test_scores_of_texts(spark):
    texts = ["a b a b", "A  b\tc", "", None, "b a b a b", "new words a"]
    table = docs(spark, texts)
    known = texts[:5]
    rows = {r["doc_id"]: r for r in ngram_scoring.score_texts(table, table.where("doc_id < 5"), frequent=1).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for t in texts]
    counts = Counter(t for x in tokens[: len(known)] for t in x)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert rows[i]["n_tokens"] == len(own) and rows[i]["train_tokens"] == total
        assert rows[i]["n_known"] == sum(counts[t] > 0 for t in own) and math.isclose(rows[i]["base_score"], base)
        assert rows[i]["score"] < 0
    assert rows[4]["score"] > rows[5]["score"] * 5 / 3


def test_count_filter_keeps_every_count_step():
    items = np.random.default_rng(6).integers(0, 2**63, 5000).astype(np.uint64)
    counts = np.arange(1, 5001)
    bits = np.zeros(8 * 200_000, bool)
    steps = ngram_scoring.steps_of(counts)
    for step in range(1, steps.max() + 1):
        for slot in ngram_scoring.slots(items[steps >= step], step, len(bits)):
            bits[slot] = True
    kept = ngram_scoring.CountFilter(np.packbits(bits, bitorder="little"), np.array([0, len(bits)]), 64)
    found = kept.counts(items)
    assert (found >= ngram_scoring.count_at(steps) - 1e-9).all() and (found / counts < 1.6).mean() > 0.95


def test_count_filter_refuses_what_does_not_fit(spark):
    counts, shift = ngram_scoring.ngram_counts(docs(spark, ["one two three four five six"]))
    assert len(ngram_scoring.build_filter(counts, shift).bits) >= 14
    with pytest.raises(ValueError, match="the limit is 4"):
        ngram_scoring.build_filter(counts, shift, limit=4)


def test_count_filter_is_held_once_while_it_is_joined(spark):
    items = np.arange(2000, dtype=np.uint64) + (np.arange(512, dtype=np.uint64)[:, None] << np.uint64(55))
    ones = np.ones(2000, np.int64).tobytes()
    rows = [(2, i, bytearray(own.tobytes()), bytearray(ones)) for i, own in enumerate(items)]
    counts = spark.createDataFrame(rows, "kind int, segment int, items binary, counts binary").repartition(8).cache()
    counts.count()
    tracemalloc.start()
    kept = ngram_scoring.build_filter(counts, 55, bits=160.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (kept.counts(items.ravel()) == 1).all()
    assert peak < 1.6 * len(kept.bits)


def test_mixing_meets_its_targets(spark):
    draw = random.Random(7)
    texts = [" ".join(draw.choices(["good", "fine", "nice"] if i % 3 else ["bad", "poor", "sad"], k=30)) for i in range(90)]
    labels = spark.createDataFrame([(i, "up" if i % 3 else "down") for i in range(0, 90, 2)], "doc_id long, domain string")
    table = docs(spark, [*texts, None, ""])
    rows = mixing.mixing_rates(table, labels, {"up": 0.5, "down": 0.5}).collect()
    total = sum(r["tokens"] for r in rows)
    for domain in ("up", "down"):
        assert math.isclose(sum(r["rate"] * r["tokens"] * r["shares"][domain] for r in rows), total / 2, rel_tol=1e-3)
    assert all(r["rate"] >= 0 for r in rows) and len(rows) == 92
    kept = mixing.repeat_by_rate(table, mixing.mixing_rates(table, labels, without=("down",)))
    assert {r["doc_id"] for r in kept.collect()} >= {i for i in range(90) if i % 3} and kept.columns == table.columns
    assert kept.where("text like '%bad%'").count() == 0


PAGE = """<html><head><title>t</title></head><body class="no-sidebar"><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>
<p>Some  text that is <b>long</b> enough<br>to read.<div class="ad">Buy</div><p>More.<script>x="</p>"</script></article>
<section class=comments><p>I read this long text with joy and shall read it again.</p></section><footer>f</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(i, "u", PAGE) for i in range(20)] + [(20, None, None), (21, "u", "")], "page_id long, url string, html string")
    fitted = main_text.learn(pages)
    rows = {r["page_id"]: r for r in main_text.main_texts(pages, fitted).collect()}
    assert rows[3]["text"] == "A & B\nSome text that is long enough to read.\nMore."
    assert rows[3]["n_chars"] == len(rows[3]["text"]) and rows[20]["text"] == rows[21]["text"] == ""


def test_messages_give_exact_marginals():
    nodes = main_text.parse("<div><p>one</p><p class=x>two</p></div>")
    fitted = main_text.PageModel({"<p>": 0.7, "x": -1.1, "<div>": 0.2, "length 1": 0.4}, (0.2, 0.8), (0.1, 0.9))
    weights = Counter()
    for state in range(2 ** len(nodes)):
        on = [state >> i & 1 for i in range(len(nodes))]
        weight = 0.2 if on[0] else 0.8
        for i, node in enumerate(nodes):
            weight *= math.exp(on[i] * sum(fitted.signs.get(s, 0) for s in node.signs))
            if i:
                chance = (fitted.runs if node.text else fitted.inner)[on[node.parent]]
                weight *= chance if on[i] else 1 - chance
        weights.update({i: weight for i in range(len(nodes)) if on[i]} | {"all": weight})
    assert np.allclose(fitted.marginals(nodes), [weights[i] / weights["all"] for i in range(len(nodes))])


def test_tool_calls_are_linked_checked_and_ordered(spark):
    calls = [
        (1, "c", "b", 1, "find", '{"n": 2.5, "q": "x"}'), (1, "b", "a", 3, "find", '{"q": 1, "z": [1]}'),
        (1, "a", None, 5, "find", '{"q":"x",  "n":1}'), (1, "a", None, 7, "find", "{}"), (1, "x", "y", 1, "other", "no json"),
        (1, "y", "x", 1, "find", None), (None, "a", None, 1, "find", "{}"),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "a", 6, "ok"), (2, "a", 1, "lost")], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([("find", {"q": "string", "n": "integer"}, ["q"])], "name string, parameters map<string,string>, required array<string>")
    rows = tool_calls.link_tool_calls(calls, results, tools).collect()
    linked = {r["call_id"]: r for r in rows if r["conv_id"] == 1}
    assert [r["call_id"] for r in rows if r["conv_id"] == 1 and r["depth"] is not None] == ["a", "b", "c"]
    assert linked["x"]["depth"] is None and linked["x"]["errors"] == ["unknown tool"]
    assert linked["a"]["message"] == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"ok"}'
    assert (linked["b"]["errors"], linked["c"]["errors"]) == (["type q", "unknown z"], ["type n"])
    assert linked["y"]["errors"] == ["not a JSON object"]
    assert [(r["status"], r["turn"]) for r in rows if r["conv_id"] == 2] == [("orphan", 1)]


def test_rows_that_share_an_id_stay_single(spark):
    texts = [(5, "one two three four five six"), (5, "other words altogether in this one"), (6, "other words altogether in this one")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(rows).collect()
    assert sorted(map(tuple, found)) == [(5, 5), (5, 5), (6, 5)]


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(7)
    for size in (1, 50, 3_000):
        a = np.unique(rng.integers(0, 2**32, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 5 :], rng.integers(0, 2**32, size // 5, dtype=np.uint64)]))
        apart = near_duplicates.parities(a) ^ near_duplicates.parities(b)
        assert sum(int(x).bit_count() for x in apart.view(np.uint64)) <= len(np.setxor1d(a, b))
        assert not (near_duplicates.parities(a) ^ near_duplicates.parities(a[::-1])).any()


def test_main_text_keeps_what_follows_an_advert_and_drops_discussions(spark):
    # Made-up pages: an advert inside a sentence, a layout name around everything, comments under another name.
    advert = PAGE.replace("Some text that is", 'Some text <span class="ad">Buy <span>now</span>!</span>that is')
    sentence = "<p>This long sentence is what the page is about, and it should stay whole.</p>"
    layout = f'<html><body><div class="layout with-sidebar"><div class="text">{sentence * 3}</div></div></body></html>'
    comments = PAGE.replace("</article>", '<section id="discussion"><p>I did not like this text at all, sorry to say.</p></section></article>')
    pages = spark.createDataFrame([(i, "u", PAGE) for i in range(20)] + [(20, "u", advert), (22, "u", comments)], "page_id long, url string, html string")
    rows = {r["page_id"]: r["text"] for r in main_text.main_texts(pages, main_text.learn(pages)).collect()}
    assert rows[20] == rows[22] == rows[0]
    assert not any(node.closed for node in main_text.parse(layout))

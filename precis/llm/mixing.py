"""Document rates that bring a corpus to target totals of tokens per domain.

Domains are soft: a classifier fitted on labelled documents gives every document
a probability for each domain, so a document counts towards several domains. The
rates are the nonnegative numbers, close to 1, under which the expected tokens
of every domain match its target; they come from projected gradient steps on
the squared error, each of which needs one pass over a narrow table and brings a
few sums to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.llm.common import stored

BOUND = 0.03  # a domain's error counts for at most 1 / BOUND times what it would with all documents


def words_of(text: str | Column) -> Column:
    """Hashes of the words of a text, which are what stands between its spaces."""
    return F.transform(F.split(text, " "), lambda word: F.xxhash64(word))


def domain_posteriors(
    documents: DataFrame, labelled: DataFrame, sample: int = 5_000, vocabulary: int = 256
) -> tuple[DataFrame, list[str]]:
    """``(doc_id, tokens, shares)`` of every row, and the names of the domains.

    ``labelled`` has ``(doc_id, domain)``. About ``sample`` labelled documents,
    chosen by a hash of the id, fit a classifier over the presence of the
    ``vocabulary`` words that speak most for one of the domains. ``shares`` holds the
    probability of each domain, by name, and ``tokens`` counts the words, which are what stands between spaces. A null
    text counts as empty. Repeated ids in ``labelled`` count once, with the
    smallest domain. Without labelled documents there is a single domain ``all``.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = stored(rows.join(F.broadcast(drawn), "doc_id").select("domain", F.array_distinct(words_of("text")).alias("words")), "labelled-words")
    sizes = {r["domain"]: r["count"] for r in texts.groupBy("domain").count().orderBy("domain").collect()}
    domains = list(sizes) or ["all"]
    gaps = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit("")))
    tokens = F.when(F.col("text") == "", 0).otherwise(gaps + 1).cast("long").alias("tokens")
    if len(domains) == 1:
        return rows.select("doc_id", tokens, F.array(F.lit(1.0)).alias("shares")), domains

    pairs = texts.select("domain", F.explode("words").alias("word"))
    word_counts = stored(pairs.groupBy("word").pivot("domain", domains).count().na.fill(0), "word-counts")
    # Columns by position, as a domain may be called anything.
    word_counts = word_counts.toDF("word", *[f"n{i}" for i in range(len(domains))])
    total = sum(sizes.values())
    overall = (sum(F.col(f"n{i}") for i in range(len(domains))) + 0.5) / (total + 1)
    # A share of each word's rate comes from the whole sample, which keeps rare words from saying much.
    rates = F.array(*[(F.col(f"n{i}") + 2 * overall) / (sizes[d] + 2) for i, d in enumerate(domains)])
    ratios = F.transform(rates, lambda rate: F.log(rate / overall))
    told = word_counts.select("word", rates.alias("rates"), ratios.alias("ratios"))
    weights: dict[str, list[float]] = {}
    for i in range(len(domains)):  # the words that speak most for each domain
        says = F.get("rates", F.lit(i)) * F.get("ratios", F.lit(i))
        for r in told.orderBy(F.desc(says), "word").limit(vocabulary // len(domains)).collect():
            weights[r["word"]] = r["ratios"]
    logits = [math.log(sizes[d] / total) for d in domains]
    found = F.array_intersect(words_of("text"), F.array(*map(F.lit, weights)))
    table = F.create_map(*[x for w, v in weights.items() for x in (F.lit(w), F.array(*map(F.lit, v)))])
    scored = rows.select("doc_id", tokens, F.transform(found, lambda w: table[w]).alias("found"))

    def summed(start: float, i: int) -> Column:
        return F.aggregate("found", F.lit(start), lambda total, values: total + values[i])

    scored = scored.select("doc_id", "tokens", F.array(*[summed(x, i) for i, x in enumerate(logits)]).alias("logits"))
    powers = F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
    scored = scored.select("doc_id", "tokens", powers.alias("powers"))
    whole = F.aggregate("powers", F.lit(0.0), lambda a, x: a + x)
    return scored.select("doc_id", "tokens", F.transform("powers", lambda x: x / whole).alias("shares")), domains


def mixing_rates(
    documents: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float] | None = None,
    total: float | None = None,
    without: tuple[str, ...] = (),
    gains: dict[str, float] | None = None,
    rounds: int = 20,
) -> DataFrame:
    """``(doc_id, tokens, shares map<domain, double>, rate)`` of every row.

    ``targets`` gives each domain's part of the wanted tokens; domains that are
    not named get none. ``total`` is the number of tokens wanted, by default as
    many as the corpus has. Without ``targets`` every domain shall
    have the tokens that it has without the documents that most likely belong to
    a domain in ``without``, times its number in ``gains`` (1 if it has none). Targets that nonnegative rates can't meet are
    approached as closely as the steps get. Rows with no token keep the rate that
    their shares give; an empty table gives an empty table.
    """
    shares, domains = domain_posteriors(documents, labelled)
    table = stored(shares, "domain-shares")
    n = len(domains)
    sums = table.agg(F.sum("tokens")).first()[0] or 0
    scale = float(max(1, sums))
    if targets is None:
        likely = F.array_position("shares", F.array_max("shares")) - 1
        kept = table.where(~likely.isin([i for i, d in enumerate(domains) if d in without]))
        held = kept.agg(*[F.sum(F.col("tokens") * F.get("shares", F.lit(i))) for i in range(n)]).first()
        wanted = np.array([(x or 0.0) * (gains or {}).get(d, 1.0) for x, d in zip(held, domains, strict=True)]) / scale
    else:
        wanted = np.array([targets.get(d, 0.0) for d in domains])
        wanted = wanted / max(wanted.sum(), 1e-300) * (sums if total is None else total) / scale

    share = [F.get("shares", F.lit(i)) for i in range(n)]

    def rate_after(steps: list[np.ndarray]) -> Column:
        """A document's rate: it starts at 1, and no step takes it below zero."""
        if not steps:
            return F.lit(1.0)
        slopes = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
        return F.aggregate(
            slopes,
            F.lit(1.0),
            lambda rate, slope: F.greatest(F.lit(0.0), rate - sum(x * F.get(slope, F.lit(i)) for i, x in enumerate(share))),
        )

    def sums_after(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected totals of the domains, and the second moments of the shares where the rate is above zero."""
        rated = table.withColumn("rate", rate_after(steps))
        reached = [F.sum(F.col("rate") * F.col("tokens") * x) / scale for x in share]
        open_tokens = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0) / scale
        moments = [F.sum(open_tokens * x * y) for x in share for y in share]
        values = np.array([x or 0.0 for x in rated.agg(*reached, *moments).first()])
        return values[:n], values[n:].reshape(n, n)

    # The gradient of the squared error in a document's rate is the error weighted by the
    # document's shares. A domain's error counts for more the fewer tokens can still answer
    # to it, so that a small domain doesn't hold up the others; the moments of all documents
    # bound how much more. Steps are kept as one slope per domain instead of a rate per row.
    steps: list[np.ndarray] = []
    reached, moments = sums_after(steps)
    bound = BOUND * moments + 1e-9 * np.eye(n)
    while np.abs(reached - wanted).max() > 1e-6 and len(steps) < rounds:
        steps.append(np.linalg.solve(moments + bound, reached - wanted))
        reached, moments = sums_after(steps)
    rated = table.withColumn("rate", rate_after(steps))
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return rated.select("doc_id", "tokens", named.alias("shares"), "rate")


def repeat_by_rate(documents: DataFrame, rates: DataFrame, least: float = 0.5) -> DataFrame:
    """Each document as many times as its rate says.

    A hash of the id decides whether the fraction of a rate above 1 gives one more
    copy, so that many documents together meet their rates. Below 1 nothing is
    drawn: a document stays once if its rate is at least ``least``, else it goes.
    ``rates`` has ``(doc_id, rate)``; of repeated ids the largest rate counts.
    Columns stay as they are.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    copies = F.when(F.col("rate") >= 1, F.floor(F.col("rate") + draw)).when(F.col("rate") >= least, 1).otherwise(0)
    times = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select("doc_id", copies.cast("int").alias("times")).where("times > 0")
    found = documents.alias("d").join(times.alias("t"), F.col("d.doc_id") == F.col("t.doc_id"))
    return found.select(F.explode(F.array_repeat(F.struct("d.*"), F.col("t.times"))).alias("row")).select("row.*")

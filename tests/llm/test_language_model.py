"""Language-model scores: counts by hand, exact seating, a proper distribution, and better scores for unseen documents."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrends.llm import language_model, queries, seating


def test_tables_match_all_seatings():
    # Every way to part five customers among tables, weighed as the process weighs it.
    def parts(items):
        if not items:
            yield []
            return
        for rest in parts(items[1:]):
            yield [[items[0]], *rest]
            for i, table in enumerate(rest):
                yield [*rest[:i], [items[0], *table], *rest[i + 1:]]

    for pull in (0.2, 3.0):
        weight = Counter()
        for tables in parts([1, 2, 3, 4, 5]):
            weight[len(tables)] += pull ** len(tables) * math.prod(math.prod(k - 0.7 for k in range(1, len(t))) for t in tables)
        mean = sum(t * w for t, w in weight.items()) / weight.total()
        drawn = seating.seated(np.full(20_000, 5), np.full(20_000, pull), 0.7, np.random.default_rng(1))
        assert drawn.mean() == pytest.approx(mean, rel=0.02)


def test_many_customers_go_on_where_the_exact_distribution_ends():
    n, tables = seating.EXACT, np.arange(1, seating.EXACT + 1)
    for pull in (0.01, 0.1, 1.0, 5.0, 20.0, 100.0, 700.0):
        log = seating.log_seatings(0.7)[n, 1:] + tables * math.log(pull)
        exact = np.average(tables, weights=np.exp(log - log.max()))
        assert seating.mean_of_many(np.array([n]), np.array([pull]), 0.7)[0] == pytest.approx(exact, rel=0.01)
    drawn = seating.seated(np.full(4000, 2000), np.full(4000, 1.0), 0.7, np.random.default_rng(1))
    assert drawn.mean() == pytest.approx(2.43, rel=0.02)


@pytest.mark.parametrize("common", [0, 3, 1_000_000])
def test_base_scores_and_total_probability(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    texts = ["a b a", "the a c", None, "", "b  B\tb"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs)
    seen = Counter(w for t in texts for w in [*(t or "").lower().split(), "</s>"])
    base = lambda t: sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in [*(t or "").lower().split(), "</s>"])
    new = spark.createDataFrame([(1, "a zz b", 0, 0.0), (1, None, 0, 0.0), (2, "q " * 5000, 0, 0.0), (None, "a", 0, 0.0)],
                                "doc_id long, text string, row int, score double")
    rows = language_model.scored(new, model).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 1), (2, 2), (4, 3), (5001, 1)]
    assert sorted(r.base_score for r in rows) == pytest.approx(sorted(map(base, ["a zz b", None, "q " * 5000, "a"])))
    # In every context, all known tokens and the one unseen word share a probability of 1.
    words, own = model.words.collect(), defaultdict(float)
    assert len(words) == len(seen)
    for r in model.pairs.collect():
        own[r.context] += r.n - language_model.DISCOUNT * r.tables
    for context in words:
        left = context.share * (sum(r.parent for r in words) + model.unseen)
        assert (own[context.word] + left) / (language_model.STRENGTH + context.n) == pytest.approx(1, abs=1e-9)


def test_scores_match_plain_python(spark):
    texts = ["x y", "x y z", "y z", "x", "z z x y", "w x y"] * 2 + ["once only here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs)
    # Which word has which number shows in its count and in the pairs it is in.
    words = {r.word: r for r in model.words.collect()}
    pairs = {(r.context, r.word): r for r in model.pairs.collect()}
    name = {w: int(language_model.numbered(language_model.tokens(language_model.pa.array([w]))[0], model.common.value)[0]) for w in "x y z w once only here".split()}
    name["</s>"] = int(language_model.numbered(np.array([language_model.END]), model.common.value)[0])

    def probability(context, word):
        c, w, pair = words.get(name.get(context)), words.get(name.get(word)), pairs.get((name.get(context), name.get(word)))
        parent = w.parent if w else model.unseen
        if c is None:
            return parent
        own = pair.n - language_model.DISCOUNT * pair.tables if pair else 0
        return (own + c.share * parent) / (language_model.STRENGTH + c.n)

    new = ["x y z", "only here x", "new words x", "", "y x"]
    got = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()}
    want = {i: sum(math.log10(probability(a, b)) for a, b in itertools.pairwise(["</s>", *t.split(), "</s>"])) for i, t in enumerate(new)}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("common", [0, 7, 40, 1_000_000])
def test_leaving_out_what_nobody_asks_for_changes_nothing(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.3, 30) if n < 500) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, i % 4 != 0) for i, t in enumerate(texts)], "doc_id long, text string, old boolean")
    old, others = docs.where("old"), docs.where("NOT old")
    whole, small = language_model.train(old), language_model.train(old, others=others)
    assert small.terms.count() < whole.terms.count() or common < 40
    scores = [{r.doc_id: (r.n_known, r.base_score, r.score) for r in rows.collect()} for rows in (
        language_model.scored(docs, whole), language_model.scored(docs, small, learned=docs.old))]
    for i, (known, base, score) in scores[0].items():
        # The draws differ a little, as pairs lie in other batches.
        assert scores[1][i][:2] == pytest.approx((known, base)) and scores[1][i][2] == pytest.approx(score, rel=0.01)


@pytest.mark.parametrize("common", [0, 20, 1_000_000])
def test_the_word_directly_before_is_the_context(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    # 80 frequent words, and rare ones that come in fixed pairs.
    often = " ".join(f"w{i}" for i in range(80))
    texts = [often] * 30 + [f"w{i} left{i % 9} right{i % 9} w{i + 1}" for i in range(45)]
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    new = spark.createDataFrame([(1, "left3 right3"), (2, "left3 right4"), (3, "left4 right4"), (4, "left4 right3")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.scored(new, model).collect()}
    assert min(score[1], score[3]) > max(score[2], score[4]) + 0.5


def test_unseen_documents_score_above_the_base(spark, data_root):
    rows = [r for r in queries.language_model_scores(spark, str(data_root / "sf0.01")).collect() if r.held_out]
    assert len(rows) > 100 and all(r.score < 0 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_rare_words_are_not_all_shuffled_at_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 0)
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j}" for j in range(200))) for i in range(20)], "doc_id long, text string")
    model, looked_up = language_model.train(docs), []

    def noted(df, name):
        if name == "rare-scores":
            looked_up.append({r.key for r in parts[0].select(F.explode(f"keys{len(looked_up)}").alias("key")).collect()})
        found = stored(df, name)
        parts.extend([found] if name == "common-scores" else [])
        return found

    parts, stored = [], language_model.stored
    monkeypatch.setattr(language_model, "stored", noted)
    assert language_model.scored(docs, model).count() == 20
    every = set().union(*looked_up)
    assert len(looked_up) > 1 and sum(map(len, looked_up)) == len(every) and max(map(len, looked_up)) < 0.6 * len(every)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.scored(docs, language_model.train(docs)).collect() == []

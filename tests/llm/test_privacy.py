"""Personal data against the plain patterns; revealing terms on a small corpus.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re

from pricetrends.llm import privacy, queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    out = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def test_spans_match_the_plain_patterns():
    rng = random.Random(2)
    for _ in range(30_000):
        text = "".join(rng.choices("a._%@@-.. +()123450é", k=rng.randrange(40)))
        assert privacy.personal_spans(text) == plain(text), text
    for text in ("x 4111 1111-1111 1111 y", "a@b.c_d@e.f", "a" * 200_000, "1" * 200_000, "+1 (784) 555-8120 on 12.197.240.125"):
        assert privacy.personal_spans(text) == (plain(text) if len(text) < 999 else []), text[:50]


def test_each_kind_is_counted_by_itself(spark, scratch):
    # Made-up addresses and numbers.
    texts = ["10.0.0.1 and 10.0.0.2", "a@b.cd, e@f.gh, i@j.kl", "4111 1111 1111 1111", "+1 (784) 555-8120 or x@y.zz", None, "nothing"]
    folder = f"{scratch}/personal-data-counts"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data_spans(spark, folder).collect()}
    assert found == {i: tuple(sum(kind == k for _, kind, _ in plain(t or "")) for k in range(4)) for i, t in enumerate(texts)}
    assert found[0] == (0, 2, 0, 0) and found[1] == (3, 0, 0, 0) and found[3] == (1, 0, 0, 1)


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(4)
    common = ["the", "and", "report", "mail", "about", "with", "office"]
    noise = lambda n: " ".join(rng.choices(common, k=n))
    texts = [f"{noise(9)} Quentarius wrote from q.v@example.com {noise(9)}" for _ in range(6)]
    texts += [f"{noise(9)} contact {i}@example.com {noise(9)}" for i in range(60)] + [noise(40) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in privacy.personal_data(docs).collect()}
    assert len(rows) == len(texts) and not rows[len(texts) - 1].base
    for i, text in enumerate(texts[:66]):
        named = {text[s.start:s.end] for s in rows[i].terms}
        assert named == ({"Quentarius", "wrote", "from"} if i < 6 else set())
    assert privacy.sanitised("ask Bo at b@c.de now", [(7, 4, 9), (10, 0, 16)]) == "ask Bo  [email] now"
    assert privacy.personal_data(docs.where("doc_id < 0")).collect() == []


def test_revealing_terms_are_marked_wherever_they_stand(spark):
    rng = random.Random(5)
    noise = lambda n: " ".join(rng.choices(["the", "and", "report", "mail", "about", "with", "office"], k=n))
    texts = [f"Quentarius {noise(40)} q.v@example.com {noise(40)} Quentarius" for _ in range(6)]
    texts += [f"{noise(30)} QUENTARIUS {noise(5)}"] + [noise(40) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.personal_data(docs).collect():
        named = [texts[r.doc_id][s.start:s.end].lower() for s in r.terms]
        assert named == ["quentarius"] * (2 if r.doc_id < 6 else r.doc_id == 6)


def test_terms_in_any_script_are_counted_as_they_are_found(spark):
    rng = random.Random(6)
    noise = lambda n: " ".join(rng.choices(["the", "and", "report", "mail", "about", "with", "office"], k=n))
    # The made-up names never occur in small letters; the common word stands in curly quotes where there is no address.
    texts = [f"{noise(5)} Жвальский Élodiane often o.z@example.com {noise(9)}" for _ in range(6)]
    texts += [f"{noise(9)} \u201coften\u201d {noise(9)}" for _ in range(200)] + [noise(20) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in privacy.personal_data(docs).collect():
        assert {texts[r.doc_id][s.start:s.end] for s in r.terms} == ({"Жвальский", "Élodiane"} if r.doc_id < 6 else set())


def test_sanitised_texts_keep_every_row(spark):
    # Made-up addresses.
    rows = [(1, "write to a.b@example.org or +49 170 1234567", "x", 1), (1, None, "x", 2), (1, None, "x", 2), (None, "nothing here", None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, number string, spans int")
    assert sorted(map(repr, map(tuple, privacy.sanitised_texts(df).collect()))) == sorted(map(repr, [
        (1, "write to [email] or [phone]", "x", 1), *rows[1:]]))

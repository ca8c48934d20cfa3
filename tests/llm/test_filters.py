"""Classifiers by held-out accuracy; personal data against plain regular expressions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from kestrel.llm import personal_data, quality, toxicity, url_filter
from kestrel.llm.samples import id_remainder


def accuracy(scored, labels, label):
    held = scored.filter("held_out").join(labels.filter(F.col(label).isin(0, 1)), "doc_id")
    return held.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()


@pytest.mark.parametrize(
    "job,label,least", [(quality.document_quality_job, "quality", (0.7, 0.95)),
                        (toxicity.document_toxicity_job, "toxic", (0.97, 0.7))])
def test_held_out_accuracy(spark, data_root, job, label, least):
    tables = f"{data_root}/sf0.1"
    scored = job(spark, tables).cache()
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    right = dict(map(tuple, accuracy(scored, spark.read.parquet(f"{tables}/labels.parquet"), label)))
    assert right[0] >= least[0] and right[1] >= least[1]


@pytest.mark.parametrize("module,label,score", [
    (quality, "quality", quality.score_quality), (toxicity, "toxic", toxicity.score_toxicity)])
def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents, module, label, score):
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (None, 1), (5, None), (6, 1)],
                                   f"doc_id bigint, {label} int")
    for known in (labels, labels.limit(0), labels.filter(f"{label} = 1")):
        rows = score(odd_documents, module.fit(odd_documents, known)).collect()
        assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)
    assert score(no_documents, module.fit(no_documents, labels)).count() == 0


def test_held_out_rows_follow_the_id(spark):
    ids = spark.createDataFrame([(7,), (None,)], "doc_id bigint")
    import zlib

    got = [r[0] for r in ids.select(id_remainder("doc_id", 5)).collect()]
    assert got == [zlib.crc32(b"7") % 5, zlib.crc32(b"null") % 5]


def plain_spans(text):
    spans = [("email", *m.span()) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[ -]", "", m[0])][::-1]
        total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_strict_forms_equal_plain_expressions():
    pick = random.Random(3)  # made-up noise, no real data
    for letters in ("ab.@_+%-c", "0123.", "0 1-2", "+0123 ().-", "a@b.c1.2+3 -_%٣é"):
        for _ in range(4000):
            text = "".join(pick.choices(letters, k=pick.randint(0, 40)))
            assert personal_data.strict_spans(text) == plain_spans(text)


def test_words_that_announce_numbers_find_unusual_ones(spark, odd_documents, no_documents):
    # Made-up numbers. The last one lacks the plus sign that the strict form wants.
    texts = [f"You can ring me at +1 555 010 {n:04d} today." for n in range(30)]
    texts += ["You can ring me at 555-010-0042 today.", "We saw 555-010-0042 birds."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    patterns = personal_data.learn_patterns(docs)
    assert ("phone", "me", "at") in set(map(tuple, patterns.collect()))
    found = {r.doc_id: r for r in personal_data.personal_data(docs, patterns).collect()}
    assert found[30].spans == "phone:19:31" and found[30].n_phone == 0
    assert found[31].spans == "" and found[0].n_phone == 1
    redacted = personal_data.redact(docs.filter("doc_id = 30"), patterns).first().text
    assert redacted == "You can ring me at <phone> today."
    assert personal_data.personal_data(odd_documents, patterns).count() == 8
    assert personal_data.learn_patterns(no_documents).collect() == []


@pytest.mark.parametrize("most_in_set", [0, 100])
def test_announced_numbers_may_hold_blanks_and_brackets(spark, monkeypatch, most_in_set):
    monkeypatch.setattr(personal_data, "MOST_IN_SET", most_in_set)
    # Made-up numbers, and patterns as if they were learnt.
    known = [("phone", "me", "at"), ("phone", "phone", "1"), ("phone", "my", "phone"), ("card", "card", "is")]
    patterns = spark.createDataFrame(known, "kind string, first string, second string")
    texts = {
        "Ring me at 555 010 0042, please.": "Ring me at <phone>, please.",
        "Ring me at (017) 555-7713.": "Ring me at <phone>.",
        "Ring me at 0049 (30) 5550 100 42 2nd floor": "Ring me at <phone> 2nd floor",
        "My card is 4111 1111 1111 1112 12/27": "My card is <card> 12/27",
        "So my phone 1 555-010-0042": "So my phone <phone>",
        "We saw 555 010 0042 birds at 12 30": "We saw 555 010 0042 birds at 12 30",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in personal_data.redact(docs, patterns).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(docs, patterns).collect()}
    assert spans[1] == "phone:11:25" and spans[4] == "phone:12:26"


def test_two_words_at_the_start_of_a_text_announce(spark):
    # Made-up numbers. Most uses of the phrase have nothing before them.
    texts = [f"Call me +1 555 010 {n:04d}" for n in range(30)]
    texts += [f"Please call me (+1 555 010 {n:04d})" for n in range(3)]
    texts += ["Call me 555-010-0042", "x" * 100 + " me 555-010-0042", "me 555-010-0042"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    patterns = personal_data.learn_patterns(docs)
    assert [tuple(r) for r in patterns.collect()] == [("phone", "call", "me")]
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, patterns).collect()}
    assert redacted[33] == "Call me <phone>" and redacted[35] == texts[35]
    assert personal_data.announcing(texts[34], 104) == ("x" * 100, "me")


def test_rare_phrases_count_beside_a_source_full_of_addresses(spark):
    # Made-up addresses: one source has thousands, another announces only six.
    texts = [" ".join(f"u{n}@a{k}.example" for n in range(100)) for k in range(80)]
    texts = [f"Members on the list: {t}" for t in texts]
    texts += [" ".join(f"then m{k} {n} wrote to x{k}q{n}@b.example today" for n in range(100)) for k in range(80)]
    texts += [f"For help please write to help{n}@c.example now." for n in range(6)]
    texts += ["For help please mail to me_at@home now."]
    texts += [f"You may reach us via desk{n}@d.example now." for n in range(6)]
    texts += ["You may reach us via desk@intranet now."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    patterns = personal_data.learn_patterns(docs)
    assert ("email", "us", "via") in set(map(tuple, patterns.collect()))
    last = personal_data.redact(docs.filter(f"doc_id = {len(texts) - 1}"), patterns).first().text
    assert last == "You may reach us via <email> now."


def test_addresses_and_rules(spark):
    urls = ["http://A.Example.org/es/1?x", "https://b.org", "https://example.org/en/12#t", None,
            "no address", "http://x.com/de/1", "http://x.com/fr/1", "ftp://myorg/a", ""]
    rows = spark.createDataFrame(
        [(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = [tuple(r)[3:] + (r.verdict,) for r in url_filter.judge(rows, url_filter.RULES)
           .orderBy("page_id").select("page_id", "url", "verdict", "host", "path", "rule").collect()]
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1][:3] == ("b.org", "", None)
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert (got[5][3], got[6][3]) == ("block", "allow") and got[7][2] is None
    assert all(r[3] in ("allow", "block") for r in got)
    assert url_filter.judge(rows.limit(0), url_filter.RULES).count() == 0

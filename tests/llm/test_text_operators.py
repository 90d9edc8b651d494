"""Quality measures, cutoffs, secrets, page text and archives against plain Python versions."""

import gzip
import hashlib
import math
import random
import re
from base64 import b32encode
from collections import Counter

import pytest

from rosterlab.llm import html, quality, secrets, warc


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if many[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_match_plain_counts(docs_of, shared_texts):
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(2048))  # confuses polynomial hashes with its mirror image
    mirrored = pattern.translate(str.maketrans("ab", "ba"))
    rows = [*shared_texts, (19, f"{pattern}\n{mirrored}\n{pattern}"), (20, "a b c a b c\na b\n\n a b\na b\n"), (21, "# * é |\n#\n#"), (22, "the same " * 400)]
    found = quality.judge(docs_of(*rows), {}).select("doc.text", "doc.q", "q.*").collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[2:7] == measured(row["text"])


def test_binomial_tail_is_exact():
    assert quality.tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality.tail(2, 5, 0.5) == pytest.approx(sum(math.comb(5, i) for i in range(3)) / 32)


def test_cutoffs_separate_bad_from_good_only_with_enough_labels(spark, docs_of):
    good, bad = "plain words in a row " * 15, "noisy$$$ words*** in### a%%% row&&& " * 15
    docs = docs_of(*((i, bad if i % 4 == 0 else good + str(i)) for i in range(4000)))
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(4000)], "doc_id long, quality int, toxic int")
    cutoffs = quality.fit_cutoffs(docs, labels)
    assert cutoffs["symbols"]["en"] == 2.0
    assert quality.fit_cutoffs(docs, labels.where("doc_id < 100")) == {rule: {} for rule in quality.RULES}
    assert quality.good_documents(docs_of(), labels).count() == 0


def test_a_small_stratum_gets_cutoffs_that_hold_together(spark, docs_of):
    good, bad = "plain words in a row " * 15, "noisy$$$ words*** in### a%%% row&&& " * 15
    docs = docs_of(*((i, bad if i % 4 == 0 else good + str(i)) for i in range(340)))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(340)], "doc_id long, quality int")
    assert quality.fit_cutoffs(docs, labels)["symbols"] == {"en": 2.0}


def test_weak_secrets_need_a_partner(docs_of):
    key = "Zx9" + "aB3dE5gH7jK" * 2  # made up
    alone, linked = f"see {key} here", f"user=deploy {key} at https://db.example.com"
    far = "user=deploy " + "word " * 100 + key
    strong = f'password: "hunter22" AKIA{"Q" * 16} {"0af" * 8}'
    texts = [(1, alone), (2, linked), (3, far), (4, strong), (5, None), (6, "token=abc")]
    found = {r["doc_id"]: r for r in secrets.scan(docs_of(*texts)).select("doc.doc_id", "found.*").collect()}
    assert [found[i]["spans"] for i in (1, 3, 5, 6)] == [""] * 4
    assert [s.split(":")[0] for s in found[2]["spans"].split(",")] == ["identifier", "key", "endpoint"]
    assert (found[4]["n_assign"], found[4]["n_access"], found[4]["n_hex"]) == (1, 1, 1)
    assert found[4]["base_spans"].startswith("assign:0:19,access:21:41,hex:42:66")


@pytest.mark.parametrize(("text", "kinds"), [  # all credentials are made up
    ("AWS_ACCESS_KEY_ID=AKIA" + "Q7" * 8 + "\nAWS_SECRET_ACCESS_KEY=wJa7" + "xY/z" * 9, ["access", "key"]),
    ("DefaultEndpointsProtocol=https;AccountName=shop;AccountKey=" + "aB3/" * 21 + "aw==;EndpointSuffix=example.net", ["identifier", "key"]),
    ("DB_USER=deploy\nDB_PASS=Zx9" + "aB3dE5gH" * 3, ["identifier", "key"]),
    ("Server=db;User ID=deploy;Pwd=Zx9" + "aB3dE5gH" * 3, ["identifier", "key"]),
    ("client_id=Zx9" + "aB3dE5gH" * 3, []),
    ("value=Zx9" + "aB3dE5gH" * 3, []),
])
def test_unquoted_settings_and_connection_strings(text, kinds):
    strong = secrets.strong_spans(text)
    spans = secrets.joined(strong + secrets.linked_spans(text, strong))
    assert [s.split(":")[0] for s in spans.split(",") if s] == kinds


@pytest.mark.parametrize(("page", "text"), [
    (None, None), ("", ""), ("<p>a<p>b", "a\n\nb"), ("x<br>y", "x\ny"), ("<ul><li>a<li>b</ul>", "- a\n- b"),
    ("<ol start=4><li>a<li>b", "4. a\n5. b"), ("<p hidden>no</p><i style='display:none'>no</i><b>yes", "yes"),
    ("<table><tr><td>one<td>2<tr><td>three<td>4</table>", "one    2\nthree  4"), ("<pre>a  b\n c</pre>", "a  b\n c"),
    ("<script>var a='<p>'</script>a &amp; b", "a & b"), ("<div>" * 5000 + "deep", "deep"),
    ("<![foo[bar]]>x<![if IE]>y<![endif]>", "xy"), (f"<ol start={'9' * 5000}><li>a</ol>", "1. a"),
    (f"<table><tr><td colspan={'9' * 5000}>a<td colspan=0>b</table>", "a  b"), ("<blockquote>" * 9000 + "deep", "  " * 40 + "deep"),
    ("a</td></p>b", "ab"),
    ("<font>" * 3000 + "<script>var a</script><i hidden>no</i><ul><li>a<li>b</ul>" + "<table><tr><td>" * 1500 + "c", "- a\n- b\n\nc"),
])
def test_page_text(page, text):
    assert html.render(page) == text


def test_random_markup_renders_in_about_its_size():
    dice = random.Random(6)
    parts = ["<![", "<!", "<!--", "-->", "]]>", ">", "<", "&#x", "&#99999999999;", "\0", "text ", "<table>", "<tr>", "<td colspan=3>", "</table>", "<ol start=-1>",
             "<li value=x>", "</li>", "<pre>\n", "</pre>", "<blockquote>", "<a b='", "'", "</", "<?php", "<script>", "</script>", "<p hidden>", "<dd>", "<br/>"]
    for _ in range(1500):
        page = "".join(dice.choices(parts, k=dice.randint(1, 60)))
        assert len(html.render(page)) < 300 * len(page)


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://d", ""), (None, "http://e", "<p>é</p>"),
             (5, "http://f", "x" * 100_000), (1, "http://a", "<p>é</p>")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = warc.read_archives(index).collect()
    first = {"<p>é</p>": 1, "": 3, "x" * 100_000: 5}
    expected = []
    for key, url, text in pages:
        payload, lead = (text or "").encode(), first[text or ""]
        revisit = key != lead
        expected.append((key, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response",
                         lead if revisit else None, b"" if revisit else payload))
    order = lambda row: (row[0] or 0, row[1])
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"]) for r in found]
    assert sorted(got, key=order) == sorted(expected, key=order)
    one = index.where("url = 'http://f'")
    assert [r["page_id"] for r in warc.read_archives(one).collect()] == [5]
    row = one.first()
    with open(row["file"], "rb") as archive:
        archive.seek(row["offset"])
        assert gzip.decompress(archive.read(row["length"])).startswith(b"WARC/1.1\r\nWARC-Type: response")

import re

import pytest

from tabledeps.llm.licence_notices import COMMON_PHRASES, DUTIES, PHRASES, documents_by_licence, read_expression, scan_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Texts made up for the test.
TEXTS = [
    "Released under the MIT License. mit\nlicense, (MIT) license",
    "CC BY-CC-by, cc_by xcc by",
    "This file is under the GNU General Public\tLicense; éGNU General Public License",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND MPL-2.0 */\nint main;",
    "license-expression : Apache-2.0 -->\r\nSPDX-License-Identifier: AND",
    "Apache\x00License " * 4000,
    "CC BY-NC 4.0",
    "nothing here",
    "",
    " \n",
    None,
    "Released under the MIT License. mit\nlicense, (MIT) license",
]


def plain_notices(text):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    phrases = [(phrase.split(), phrase, licence) for phrase, licence in PHRASES.items()]
    return len(words), {(i, p, l) for i in range(len(words)) for w, p, l in phrases if words[i : i + len(w)] == w}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(None, "mit license", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, licence string")


def test_notices_match_a_plain_search(docs):
    rows = scan_licences(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        words, notices = plain_notices("mit license" if row.doc_id is None else TEXTS[row.doc_id])
        assert row.n_words == words
        assert len(row.notices) == len(notices)
        assert {(n.word, n.phrase, n.licence) for n in row.notices} == notices
        assert {n[2] for n in notices} <= set(row.licences)


def test_expressions_behind_tags_are_evaluated(docs):
    rows = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert rows[3].licences == ["gpl", "mit", "mpl"] and rows[3].duty == DUTIES["mpl"]
    assert [e.expression for e in rows[4].expressions] == ["apache-2.0"]
    assert rows[7].duty == 0 and rows[7].licences == []


@pytest.mark.parametrize(
    "text, licences, duty",
    [
        ("gpl-3.0-only or mit", ["gpl", "mit"], 0.2),
        ("gpl-3.0-only and mit", ["gpl", "mit"], 0.6),
        ("mit or apache-2.0 and agpl-3.0-only", ["agpl", "apache", "mit"], 0.2),
        ("(mit or apache-2.0) and agpl-3.0-only", ["agpl", "apache", "mit"], 0.8),
        ("gpl-2.0+ with gcc-exception-3.1 and isc", ["gpl", "isc"], 0.4),
        ("agpl-3.0 with anything", ["agpl"], 0.8),
        ("licenseref-own", ["other"], 1.0),
        ("mit or", ["mit"], 0.2),
        ("mit) and gpl-3.0", ["mit"], 0.2),
        ("(" * 5000 + "mit" + ")" * 5000, ["mit"], 0.2),
    ],
)
def test_operators_bind_as_in_licence_expressions(text, licences, duty):
    assert read_expression(text)[1:] == (licences, duty)


@pytest.mark.parametrize("text", ["", "or mit", "(mit", "()", "*/"])
def test_incomplete_expressions_give_nothing(text):
    assert read_expression(text) is None


def test_documents_report_common_notices(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in documents_by_licence(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        words, notices = plain_notices(text)
        common = [n for n in notices if n[1] in COMMON_PHRASES]
        starts = [n[0] for n in common]
        want = (words, len(common), min(starts, default=None), max(starts, default=None), ",".join(sorted({n[2] for n in common})))
        assert tuple(rows[i])[1:6] == want
    assert rows[6].base_labels == "cc-by" and rows[6].labels == "cc-by,cc-by-nc"


def test_an_empty_table_gives_no_rows(docs):
    assert scan_licences(docs.limit(0)).count() == 0

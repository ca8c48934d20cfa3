import pytest

from kestrel.plans import access_log, words
from kestrel.sources.files import read_table, read_text_folder
from tests.helpers import assert_same, duck


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_small_word_count(spark):
    got = {r.word: r["count"] for r in
           words.word_count(lines(spark, ["fox den fox", "den", "owl fox"])).collect()}
    assert got == {"fox": 3, "den": 2, "owl": 1}


def test_word_edge_cases(spark):
    # Composed and decomposed "é" are different words; an empty line is one empty word.
    values = ["café café", "", "  ", "a  b ", "A a", "x\ty"]
    got = {r.word: r["count"] for r in words.word_count(lines(spark, values)).collect()}
    assert got == {"café": 1, "café": 1, "": 2, "a": 2, "b": 1, "A": 1, "x\ty": 1}
    report = {r.line for r in words.word_count_report(lines(spark, values)).collect()}
    assert ", 2" in report and "a, 2" in report


def test_top_words_ties(spark):
    values = ["b a c", "c a b", "d"]
    got = [tuple(r) for r in words.top_words(lines(spark, values), k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_word_count_reads_a_folder(spark, tmp_path):
    (tmp_path / "one.txt").write_text("a b\nb\n")
    (tmp_path / "two.txt").write_text("a\n")
    got = {r.word: r["count"] for r in words.word_count_job(spark, str(tmp_path)).collect()}
    assert got == {"a": 2, "b": 2}


def test_log_tokens(spark):
    # Made-up access-log lines, including truncated and odd first tokens.
    values = ["10.0.0.1 - - [x]", "10.0.0.1 - -", "", " 10.0.0.2 lead", "-", "::1 - -",
              "10.0.0.3", "10.0.0.3 b", "10.0.0.3"]
    log = lines(spark, values)
    counts = {r.ip: r.hits for r in access_log.ip_counts(log).collect()}
    assert counts == {"10.0.0.1": 2, "-": 1, "::1": 1, "10.0.0.3": 3}
    top = [tuple(r) for r in access_log.top_ips(log, k=3).collect()]
    assert top == [(1, "10.0.0.3", 3), (2, "10.0.0.1", 2), (3, "-", 1)]
    ext = {r.extreme: (r.ip, r.hits) for r in access_log.ip_extremes(log).collect()}
    assert ext == {"least": ("-", 1), "most": ("10.0.0.3", 3)}
    ips = access_log.distinct_ip_set(log).collect()[0].ips
    assert ips == sorted(counts)


def test_no_tokens(spark):
    log = lines(spark, ["", " x"])
    assert access_log.ip_extremes(log).count() == 0
    assert access_log.distinct_ip_set(log).collect()[0].ips == []
    assert access_log.top_ips(log).count() == 0


def test_top_ips_is_not_a_full_sort(spark, sf001):
    plan = access_log.top_ips(read_table(spark, sf001, "access_log"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "TakeOrderedAndProject" in text


EXPECTED = [
    ("word_count", words.word_count, "word_lines", words.WORD_COUNT_SQL, False),
    ("word_count_report", words.word_count_report, "word_lines", words.WORD_COUNT_REPORT_SQL,
     False),
    ("top_words", words.top_words, "word_lines", words.TOP_WORDS_SQL, True),
    ("ip_counts", access_log.ip_counts, "access_log", access_log.IP_COUNTS_SQL, False),
    ("top_ips", access_log.top_ips, "access_log", access_log.TOP_IPS_SQL, True),
    ("ip_extremes", access_log.ip_extremes, "access_log", access_log.IP_EXTREMES_SQL, False),
    ("distinct_ip_set", access_log.distinct_ip_set, "access_log",
     access_log.DISTINCT_IP_SET_SQL, False),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,table,sql,ordered", EXPECTED, ids=[r[0] for r in EXPECTED])
def test_matches_expected_sql(spark, data_root, which, name, job, table, sql, ordered):
    tables = f"{data_root}/{which}"
    assert_same(job(read_table(spark, tables, table)), duck(tables), sql, ordered=ordered)


def test_text_folder_round_trip(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "access_log")
    table.write.text(str(tmp_path / "log"))
    back = read_text_folder(spark, str(tmp_path / "log"), line_sep="\n")
    assert back.count() == table.count()
    assert access_log.top_ips(back).collect() == access_log.top_ips(table).collect()


def test_status_and_hourly_reports(spark):
    # Made-up access-log lines: complete, truncated, dash byte count, other time zones.
    values = [
        '10.0.0.1 - - [01/Jan/2026:08:15:00 +0800] "GET /a HTTP/1.1" 200 100 "-" "x"',
        '10.0.0.2 - - [01/Jan/2026:08:59:59 +0800] "GET /b HTTP/1.1" 200 - "-" "x"',
        '10.0.0.1 - - [01/Jan/2026:00:30:00 +0000] "POST /c HTTP/1.1" 404 7 "-" "x"',
        ' 10.0.0.3 - - [01/Jan/2026:09:00:00 +0800] "GET /d HTTP/1.1" 500 1 "-" "x"',
        '10.0.0.4 - - [01/Jan/2026:09:00:00 +0800]',
        "",
    ]
    log = lines(spark, values)
    status = {r.status: (r.requests, r.bytes) for r in access_log.log_status_counts(log).collect()}
    assert status == {200: (2, 100), 404: (1, 7), 500: (1, 1), None: (2, 0)}
    hours = {str(r.hour): (r.requests, r.clients) for r in
             access_log.log_hourly_hits(log).collect()}
    assert hours == {"2026-01-01 00:00:00": (3, 2), "2026-01-01 01:00:00": (2, 1),
                     "None": (1, 0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_log_reports_match_expected_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    log, con = read_table(spark, tables, "access_log"), duck(tables)
    assert_same(access_log.log_status_counts(log), con, access_log.LOG_STATUS_COUNTS_SQL)
    assert_same(access_log.log_hourly_hits(log), con, access_log.LOG_HOURLY_HITS_SQL)

"""Strict reading of JSON, numbers, CSV lines and HTML; exports of odd values."""

from pyspark.sql import functions as F

from tickstream.functions import jsonfields as J
from tickstream.functions.codes import decode_weight
from tickstream.functions.text import csv_fields, strip_noise
from tickstream.operators import messages as M
from tickstream.operators.clustering import fit_batches
from tickstream.operators.instruments import clean_flag
from tickstream.operators.pages import bank_rows, page_links
from tickstream.sources import sinks


def column(spark, values, expr):
    frame = spark.createDataFrame([(value,) for value in values], "v string").coalesce(1)
    return [row[0] for row in frame.select(expr(F.col("v"))).collect()]


def test_only_one_whole_json_object_counts(spark):
    good = ['{"a": 1}', ' {"a": "x"}\n', "{}"]
    bad = ["{'a': 1}", '{"a": 1} x', '{"a": 1} {"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1', "[1]",
           '{"a": 1}],[{"b": 1}', '{"a": 1}]],[[{"b": 1}', '{"a": 1}]', '{"a": 1}}',
           '{"a": NaN}', '[{"a": 1}]', "7", '"x"', "null", "", None]
    found = column(spark, good + bad, lambda v: J.text_fields(v, ["a"]))
    assert [row and row["a"] for row in found[:3]] == ["1", "x", None] and found[2] is not None
    assert found[3:] == [None] * len(bad)
    parsed = column(spark, good + bad[1:9], lambda v: J.is_object(J.parse_json(v)))
    assert parsed == [True] * 3 + [False] * 8


def test_inferred_types(spark):
    # Made-up messages: numbers at the limits of 64 bits, a repeated key, keys that differ in case.
    values = ['{"whole": 9223372036854775807, "large": 9223372036854775808, "point": 100.0, "mixed": 1}',
              '{"whole": -5, "large": 1, "twice": 1, "twice": "x", "mixed": true, "Mixed": null}',
              '{"whole": 1}],[{"never": 1}', "[1]", None]
    frame = spark.createDataFrame([("trades", value) for value in values], "topic string, value string")
    found = {row[0]: tuple(row[1:]) for row in M.infer_schema(frame).collect()}
    assert found == {"whole": ("bigint", 2, 2), "large": ("double", 2, 2), "point": ("double", 1, 1),
                     "mixed": ("string", 2, 2), "twice": ("string", 1, 1), "Mixed": ("string", 1, 0)}


def test_clean_fields_end_where_the_line_ends(spark):
    lines = ["Plain name", "Name\u2028", "Name\u0085", "Name\n"]
    assert column(spark, lines, clean_flag) == [True, False, False, True]


def test_comments_and_scripts_hide_each_other(spark):
    html = ['<!-- <script> --><a href="/a">a</a><script>"<a>"</script>', '<script>"<!--"</script><a>b</a><!-- -->']
    assert column(spark, html, strip_noise) == ['<a href="/a">a</a>', "<a>b</a>"]


def test_numbers(spark):
    good, bad = ["1", " 0.5 ", "-1e3", ".5", "2."], ["NaN", "Infinity", "0.5d", "1f", "", "x", None]
    assert column(spark, good + bad, M.number) == [1.0, 0.5, -1000.0, 0.5, 2.0] + [None] * len(bad)
    assert column(spark, ["0.085083068", "0.085083068\n"], decode_weight) == ["USD", None]


def test_csv_lines_with_quotes(spark):
    long = "x," * 50_000
    found = column(spark, [f'"{long}",b', 'x"a,b"y,z', '"a ""b"", c",', '"open,b', ""], csv_fields)
    assert found == [[long, "b"], ['x"a,b"y', "z"], ['a "b", c', ""], ['"open', "b"], [""]]


def test_exports_keep_line_breaks_and_nulls(spark, tmp_path):
    rows = [("two\nlines", None), ('a "b", c', ""), (None, "é")]
    frame = spark.createDataFrame(rows, "name string, city string").repartition(3)
    sinks.export_csv(frame, str(tmp_path / "csv"))
    found = sinks.read_csv_export(spark, str(tmp_path / "csv"), frame.schema).collect()
    assert set(map(tuple, found)) == set(rows)
    sinks.export_json(frame, str(tmp_path / "json"))
    assert all("city" in row[0] and "name" in row[0]
               for row in spark.read.text(str(tmp_path / "json")).collect())


def test_html_as_it_is_written(spark):
    html = """<a href='/one'>one</a> <a class=x href=/two>two</a> <a title="a > b" href="/three">three</a>
        <a data-href="/no">no</a> <a title="href=/no">no</a> <abbr href="/no">no</abbr>
        <table><tr><td>1.<td>Bank<td>City<td>Branch<td title='>'>CODE
        <tr><td>2.</td><td>Other</td><td>b</td><td>c</td><td>d</td></tr></table>"""
    page = spark.createDataFrame([(1, None, None, html)],
                                 "page_id long, fetched_at timestamp, country string, html string")
    links = [(row["text"], row["path"]) for row in page_links(page).orderBy("pos").collect()]
    assert links == [("one", "/one"), ("two", "/two"), ("three", "/three")]
    rows = [(row["name"], row["swift"]) for row in bank_rows(page).orderBy("row_no").collect()]
    assert rows == [("Bank", "CODE"), ("Other", "d")]


def test_ties_go_to_the_lowest_centre(spark):
    vectors = [[0, 1, 3, 3], [2, 0, 0, 3], [3, 4, 2, 2], [3, 3, 2, 4], [1, 1, 0, 4], [0, 3, 3, 2],
               [1, 2, 4, 0]]
    frame = spark.createDataFrame([(1, [float(x) for x in v]) for v in vectors],
                                  "batch_time int, features array<double>")
    centres = {row["cluster"]: (row["centre"], row["size"]) for row in fit_batches(frame).collect()}
    sizes = dict.fromkeys(centres, 0)
    for v in vectors:
        sizes[min(centres, key=lambda c: (sum((a - b) ** 2 for a, b in zip(v, centres[c][0])), c))] += 1
    assert sizes == {cluster: size for cluster, (_, size) in centres.items()}

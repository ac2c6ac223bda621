"""Text sources and sinks: reading files, numbering lines, round trips, jobs."""

import os

import pytest

from graphwright.operators import paths, profile
from graphwright.plans import jobs
from graphwright.sources.lines import read_text_lines
from graphwright.sources.records import DISTANCE_SCHEMA, read_records, write_records


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


@pytest.fixture
def three_files(tmp_path):
    folder = tmp_path / "numbers"
    counts = {"a.txt": 50, "b.txt": 5000, "c.txt": 700}
    start = 1
    for name, n in counts.items():
        write(str(folder / name), "".join(f"{i}\n" for i in range(start, start + n)))
        start += n
    return str(folder), counts


def test_lines_by_file(spark, three_files):
    folder, counts = three_files
    got = {os.path.basename(r["file_name"]): r["lines"] for r in profile.count_lines_by_file(read_text_lines(spark, folder)).collect()}
    assert got == counts


def test_records_round_trip_from_two_folders(spark, tmp_path):
    rows = [("1", "2", 1), ("1", "3", 2), ("a-1", "c", 8)]
    df = spark.createDataFrame(rows, DISTANCE_SCHEMA)
    write_records(df.where("hops < 8"), str(tmp_path / "one"))
    write_records(df.where("hops = 8"), str(tmp_path / "two"))
    back = read_records(spark, [str(tmp_path / "one"), str(tmp_path / "two")], DISTANCE_SCHEMA)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in DISTANCE_SCHEMA]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_social_graph_split_over_files(spark, tmp_path):
    folder = tmp_path / "social"
    write(str(folder / "p1.txt"), "1 2\n2 1\n2 10\n10 2\n")
    write(str(folder / "p2.txt"), "1 10\n10 3\n10 3\n")
    write(str(folder / "p3.txt"), "3 4\n4 4\n20 21\n21 20\n")
    edges = jobs.load_lines(spark, str(folder)).transform(lambda d: d)
    from graphwright.sources.edges import edges_of

    e = edges_of(edges)
    assert profile.count_vertices(e).first()[0] == 7
    hist = [tuple(r) for r in paths.path_length_histogram(paths.shortest_paths(e, 8)).collect()]
    assert hist == [(1, 7), (2, 3), (3, 2)]


def test_degree_and_friend_jobs_write_sorted_text(spark, tmp_path):
    src = tmp_path / "in"
    write(str(src / "e.txt"), "1 2\n2 1\n2 10\n10 2\n1 10\n10 3\n10 3\n3 4\n4 4\n20 21\n21 20\n\n")
    summary = jobs.degrees_job(spark, str(src), str(tmp_path / "out"), str(tmp_path / "in_deg"))
    assert summary == {"malformed": 1}
    lines = spark.read.text(str(tmp_path / "out")).collect()
    assert [r.value for r in lines][:2] == ["10\t3", "1\t2"]
    jobs.friends_job(spark, str(src), str(tmp_path / "friends"))
    assert [r.value for r in spark.read.text(str(tmp_path / "friends")).collect()] == ["1\t2", "2\t10", "20\t21", "3\t10"]


def test_distance_job_resumes_from_saved_rounds(spark, tmp_path):
    src = tmp_path / "chain"
    write(str(src / "c.txt"), "".join(f"{i} {i + 1}\n" for i in range(1, 11)))
    state = str(tmp_path / "state")
    first = jobs.distances_job(spark, str(src), str(tmp_path / "p1"), str(tmp_path / "h1"), 4, state)
    assert first["histogram"] == [(1, 10), (2, 9), (3, 8), (4, 7)]
    # a second run with a higher limit continues after round 4
    second = jobs.distances_job(spark, str(src), str(tmp_path / "p2"), str(tmp_path / "h2"), 8, state)
    assert second["histogram"][-1] == (8, 3)
    from graphwright.operators.paths import saved_levels

    assert sorted(saved_levels(spark, state)) == list(range(1, 9))


def test_triangle_job_from_saved_wedges(spark, tmp_path):
    src = tmp_path / "k4"
    write(str(src / "k.txt"), "1 2\n1 3\n1 4\n2 3\n2 4\n3 4\n")
    jobs.wedges_job(spark, str(src), str(tmp_path / "wedges"))
    jobs.triangles_job(spark, str(tmp_path / "wedges"), str(tmp_path / "tri"), from_wedges=True)
    got = sorted(r.value for r in spark.read.text(str(tmp_path / "tri")).collect())
    assert got == ["1-2-3", "1-2-4", "1-3-4", "2-3-4"]


def test_pagerank_job_writes_one_ordered_file(spark, tmp_path):
    write(str(tmp_path / "links" / "l.txt"), "1: 2 3\n2: 3 5\n3: 1\n4: 1 3\n5:\n")
    write(str(tmp_path / "titles" / "t.txt"), "Surfing\nOcean\nTarget_Park\nKitesurfing\nWindsurfing\n")
    out = str(tmp_path / "rank")
    summary = jobs.pagerank_job(spark, str(tmp_path / "links"), str(tmp_path / "titles"), out, taxed=True, iterations=1)
    assert summary["output"] == out + "_taxation" and summary["malformed"] == 1
    parts = [p for p in os.listdir(out + "_taxation") if p.startswith("part-")]
    assert len(parts) == 1
    lines = [r.value for r in spark.read.text(out + "_taxation").collect()]
    assert lines[0].startswith("(3,(") and lines[0].endswith(",Target_Park))")
    assert len(lines) == 4


def test_parse_job_fails_by_default_and_quarantines(spark, tmp_path):
    # made-up edge file with one deliberately malformed line
    write(str(tmp_path / "e" / "e.txt"), "1 2\nlonely\n3 4\n")
    with pytest.raises(Exception):
        jobs.parse_edges_job(spark, str(tmp_path / "e"), str(tmp_path / "strict"))
    summary = jobs.parse_edges_job(spark, str(tmp_path / "e"), str(tmp_path / "ok"), quarantine=str(tmp_path / "bad"))
    assert summary == {"malformed": 1}
    assert spark.read.parquet(str(tmp_path / "ok")).count() == 2


def test_command_line_jobs(spark, tmp_path):
    src = tmp_path / "e"
    write(str(src / "e.txt"), "# demo graph\n1 2\n\n2\t3\n3 4 99\n4  5\n01 1\n")
    assert jobs.run(spark, ["count-lines", str(src), str(tmp_path / "n")]) == {"edges": 7}
    assert [r.value for r in spark.read.text(str(tmp_path / "n")).collect()] == ["7"]
    assert jobs.run(spark, ["count-tokens", str(src), str(tmp_path / "t")]) == {"nodes": 10}
    summary = jobs.run(spark, ["counts-by-file", str(src), str(tmp_path / "f"), str(tmp_path / "v")])
    assert summary == {"vertices": 8, "malformed": 1}
    assert [r.value for r in spark.read.text(str(tmp_path / "v")).collect()] == ["8"]
    jobs.run(spark, ["symmetrize", str(src), str(tmp_path / "s")])
    assert spark.read.text(str(tmp_path / "s")).count() == 12
    lines = tmp_path / "p"
    spark.createDataFrame([("x", "1: 2"), ("x", "2:")], "file_name string, value string").write.parquet(str(lines))
    out = jobs.run(spark, ["--format", "parquet", "parse-links", str(lines), str(tmp_path / "l"), "--quarantine", str(tmp_path / "q")])
    assert out == {"malformed": 1}


def test_strict_link_parsing_and_corrupt_records_fail(spark, tmp_path):
    from graphwright.sources.links import parse_links

    # made-up link lines; the second has no targets
    lines = spark.createDataFrame([("l.txt", "1: 2 3"), ("l.txt", "2: ")], "file_name string, value string")
    with pytest.raises(Exception, match="no_targets"):
        parse_links(lines, "raise").collect()
    assert parse_links(lines, "drop").count() == 1
    # a saved record with a non-integer hop count must not read back silently
    write(str(tmp_path / "bad" / "part-0.txt"), "1\t2\tx\n")
    with pytest.raises(Exception):
        read_records(spark, str(tmp_path / "bad"), DISTANCE_SCHEMA).collect()

from collections import defaultdict

from kilowatt.llm import lines


def plain(rows, documents, least):
    key = lambda line: line.strip(" \t\n\x0b\f\r").encode().lower()
    having = defaultdict(int)
    for _, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            having[k] += 1
    out = []
    for doc, text in rows:
        parts = (text or "").split("\n")
        kept = [x for x in parts if having[key(x)] < documents or len(key(x).decode()) < least]
        out.append((doc, "\n".join(kept), len(parts), len(parts) - len(kept)))
    return sorted(out, key=str)


def test_lines_equal_a_plain_count(spark):
    rows = [(i, f"Shared  line \nown {i}\n\n shared  LINE\t\né\n{'x' * (i % 3)}") for i in range(12)]
    rows += [(50, None), (51, ""), (None, "shared  line"), (None, None), (0, "own 3"), (0, "own 3"), (52, "own 3\n" * 5000)]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, place int")
    for documents, least in ((10, 1), (3, 2), (1, 1)):
        got = lines.drop_repeated_lines(docs, documents, least)
        assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == plain(rows, documents, least)


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_later_deliveries_count_the_earlier_ones(spark, tmp_path):
    rows = [(i, f"everywhere\nhalf {i % 2}\nown {i}") for i in range(24)]
    table = lambda part: spark.createDataFrame(part, "doc_id long, text string")
    folder = str(tmp_path / "runs")
    known = lines.LineRuns.create(spark, 6, folder)
    for day in range(5):
        delivery = rows[4 * day : 4 * day + 4]
        for _ in range(2):  # a delivery that is run again changes nothing
            got = lines.drop_repeated_lines(table(delivery), batches=1, known=known, delivery=f"day {day}").collect()
            so_far = plain(rows[: 4 * day + 4], 6, 1)
            assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == sorted(r for r in so_far if r[0] >= 4 * day)
            known = lines.LineRuns.open(spark, folder)
    assert len(known.batches) == 5 and sorted(level for level, _ in known.runs) == [0, 1]
